"""Subtotals, rankings and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.numbers import ratio
from creditloom.runtime import get_shuffle_partitions, spread


def aggregate_dimensions(
    rows: DataFrame,
    dims: Sequence[str],
    measures: Sequence[Column],
    grouping_sets: Sequence[Sequence[str]] | None = None,
) -> DataFrame:
    """Aggregate over `grouping_sets`, or over the full cube of `dims` by default.

    `total_level` is the grouping id: one bit per rolled-up dimension, with the first dimension as
    the most significant bit. It distinguishes subtotals from actual null values. Measures are
    computed from the input rows at each level.
    """
    groups = (
        rows.cube(*dims)
        if grouping_sets is None
        else rows.groupingSets(grouping_sets, *dims)
    )
    totals = groups.agg(F.grouping_id().cast("int").alias("total_level"), *measures)
    return totals.select("total_level", *totals.drop("total_level").columns)


def cube_grouping_sets(dims: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets of a cube over `dims`."""
    return [
        subset for size in range(len(dims) + 1) for subset in combinations(dims, size)
    ]


def rollup_grouping_sets(levels: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets of a rollup, from the grand total to the finest level."""
    return [levels[:depth] for depth in range(len(levels) + 1)]


def aggregate_with_distinct_counts(
    rows: DataFrame,
    dims: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    member_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Compute sums and the exact count of distinct non-null `members` per `total_level` and group.

    `rows` has one row per `member_col` and combination of `dims`; its other columns are summed.
    A distinct count inside a cube would shuffle every row once per level. Instead, rows are
    partitioned by member once and expanded locally, so only aggregates are shuffled afterwards.

    The partition count scales with the expanded row count. If `rows` is expensive to count, pass an
    upper bound as `row_count`; it does not affect the result.
    """

    def build_grouping_key(subset: Sequence[str]) -> Column:
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(dims)) if name not in subset
        )
        values = [
            F.when(F.lit(name in subset), F.col(name)).alias(name) for name in dims
        ]
        return F.struct(F.lit(grouping_id).alias("total_level"), *values)

    measure_cols = rows.drop(member_col, *dims).columns
    sums = [
        F.sum(name).cast(rows.schema[name].dataType).alias(name)
        for name in measure_cols
    ]
    row_count = rows.count() if row_count is None else row_count
    return (
        spread(rows, [member_col], row_count * len(grouping_sets))
        .select(
            member_col,
            *measure_cols,
            F.inline(F.array(*map(build_grouping_key, grouping_sets))),
        )
        .groupBy(member_col, "total_level", *dims)
        .agg(*sums)
        .groupBy("total_level", *dims)
        .agg(F.count(member_col).alias("members"), *sums)
    )


def top_n_with_share(
    rows: DataFrame, keys: Sequence[str], value_col: str, tie_breaker: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group, with `rank_no` and their `share` of the group total.

    Groups are salted into hash buckets that each keep their own top rows and subtotal, so the final
    ranking processes at most `n` rows per bucket regardless of group size.
    """
    sort_order = [F.desc(value_col), F.asc(tie_breaker)]
    bucket_window = Window.partitionBy(
        *keys,
        F.pmod(
            F.xxhash64(tie_breaker), F.lit(get_shuffle_partitions(rows.sparkSession))
        ),
    )
    group_window = Window.partitionBy(*keys)
    candidates = rows.withColumns(
        {
            "_heat_rank": F.row_number().over(bucket_window.orderBy(*sort_order)),
            "_heat_total": F.sum(value_col).over(bucket_window),
        }
    ).filter(F.col("_heat_rank") <= n)
    group_total = F.sum(F.when(F.col("_heat_rank") == 1, F.col("_heat_total"))).over(
        group_window
    )
    return candidates.select(
        *keys,
        F.row_number().over(group_window.orderBy(*sort_order)).alias("rank_no"),
        *rows.drop(*keys).columns,
        ratio("share", value_col, group_total),
    ).filter(F.col("rank_no") <= n)


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's count of `observations`, named quantiles and `largest` value.

    Quantile q lies at position q * (n - 1) of the sorted non-null values, interpolated linearly.
    Values are first aggregated into a histogram, so group size is bounded by the value range. Use
    it for discrete values such as whole seconds or days.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    histogram = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
        .withColumns(
            {
                "_passed": F.sum("_count").over(running_window),
                "observations": F.sum("_count").over(group_window),
            }
        )
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_passed") > position, F.col(value_col)))

    def quantile(fraction: float) -> Column:
        position = (F.col("observations") - 1) * float(fraction)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return histogram.groupBy(*keys, "observations").agg(
        *[quantile(fraction).alias(name) for name, fraction in quantiles.items()],
        F.max(value_col).alias("largest"),
    )
