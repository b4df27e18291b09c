"""Skew-aware window calculations over each key's ordered rows.

A window partitioned by customer or case puts all of that key's rows in one task. Here a hot key
is range-partitioned into slices. Each slice is pre-aggregated on the map side, the few partial
aggregates are accumulated in order, and each slice then starts from a seed row that carries the
aggregate of all preceding slices. Other keys use a regular window in the same shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditloom.functions.columns import ColumnOrName, all_of, all_present, as_column
from creditloom.operators.skew import HotKeys, find_hot_keys

_SLICE, _IS_SEED = "_slice", "_is_seed"


@dataclass(frozen=True)
class Fold:
    """A running aggregate over preceding or following rows. Null if they have no non-null value."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column] | None

    def along(self, name: str) -> Column:
        """Return the window function that aggregates column `name` in window order."""
        return (
            self.aggregate(name) if self.aggregate else F.last(name, ignorenulls=True)
        )

    def summarise(self, name: str, order_by: Sequence[str], ahead: bool) -> Column:
        """Return the expression that aggregates column `name` over a whole slice."""
        if self.aggregate:
            return self.aggregate(name)
        sort_key = F.when(F.col(name).isNotNull(), F.struct(*order_by))
        return F.min_by(name, sort_key) if ahead else F.max_by(name, sort_key)


def total(value: ColumnOrName) -> Fold:
    """Return a fold that computes the running sum."""
    return Fold(as_column(value), F.sum)


def highest(value: ColumnOrName) -> Fold:
    """Return a fold that computes the running maximum."""
    return Fold(as_column(value), F.max)


def nearest(value: ColumnOrName) -> Fold:
    """Return a fold for the nearest non-null value. Wrap the value in a struct to include nulls."""
    return Fold(as_column(value), None)


def _fold_window(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    folds: Mapping[str, Fold],
) -> DataFrame:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {name: fold.along(name).over(window) for name, fold in folds.items()}
    )


def _fold_in_direction(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    hot: HotKeys | None,
    ahead: bool,
) -> DataFrame:
    hot = find_hot_keys(rows, keys, order_by) if hot is None else hot
    direction = F.desc if ahead else F.asc
    sort_cols = [direction(name) for name in order_by]
    with_values = rows.withColumns({name: fold.value for name, fold in folds.items()})
    if not hot:
        return _fold_window(with_values, keys, sort_cols, folds)

    sliced = hot.with_slice(with_values, _SLICE)
    partial_aggs = (
        sliced.filter(hot.is_hot())
        .groupBy(*keys, _SLICE)
        .agg(
            *[
                fold.summarise(name, order_by, ahead).alias(name)
                for name, fold in folds.items()
            ]
        )
    )
    seeds = _fold_window(partial_aggs, keys, [direction(_SLICE)], folds)
    seeded = sliced.withColumn(_IS_SEED, F.lit(False)).unionByName(
        seeds.withColumn(_IS_SEED, F.lit(True)), allowMissingColumns=True
    )
    aggregated = _fold_window(
        seeded, [*keys, _SLICE], [F.desc(_IS_SEED), *sort_cols], folds
    )
    return aggregated.filter(~F.col(_IS_SEED)).drop(_SLICE, _IS_SEED)


def look_back(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per fold, aggregated over the strictly preceding rows with the same key.

    `order_by` must be unique within each key. If `rows` is expensive to compute, pass `hot`
    detected on a cheaper DataFrame with the same key and ordering columns.
    """
    return _fold_in_direction(rows, keys, order_by, folds, hot, ahead=False)


def look_ahead(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `look_back`, but aggregate over the strictly following rows."""
    return _fold_in_direction(rows, keys, order_by, folds, hot, ahead=True)


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    starts_new_run: Callable[[Column, Column], Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a zero-based `run_no` per key, incremented where `starts_new_run(previous, current)`.

    For a hot key, runs are numbered within each slice and then offset by those in earlier slices.
    """
    hot = find_hot_keys(rows, keys, order_by) if hot is None else hot
    value_struct = F.struct(value_col)

    def count_boundaries(last: Column, first: Column, window: WindowSpec) -> Column:
        previous = F.lag(last).over(window)
        is_boundary = previous.isNotNull() & starts_new_run(
            previous[value_col], first[value_col]
        )
        return F.count_if(is_boundary).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    if not hot:
        return rows.withColumn(
            "run_no",
            count_boundaries(
                value_struct, value_struct, Window.partitionBy(*keys).orderBy(*order_by)
            ),
        )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    sliced = hot.with_slice(rows, _SLICE)
    numbered = sliced.withColumn(
        "run_no", count_boundaries(value_struct, value_struct, slice_window)
    )
    slice_stats = (
        numbered.filter(hot.is_hot())
        .groupBy(*keys, _SLICE)
        .agg(
            F.min_by(value_struct, F.struct(*order_by)).alias("_first"),
            F.max_by(value_struct, F.struct(*order_by)).alias("_last"),
            F.max("run_no").alias("_inside"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy(_SLICE)
    prior_inner_boundaries = F.sum("_inside").over(key_window) - F.col("_inside")
    offset = prior_inner_boundaries + count_boundaries(
        F.col("_last"), F.col("_first"), key_window
    )
    offsets = slice_stats.select(
        F.struct(*keys, _SLICE).alias("_of"), offset.alias("_offset")
    )
    same_slice = all_of(
        F.col(name).eqNullSafe(F.col("_of")[name]) for name in (*keys, _SLICE)
    )
    # Safe to broadcast: there is one offset per hot-key slice, and `find_hot_keys` caps the slices.
    return numbered.join(F.broadcast(offsets), same_slice, "left").select(
        *rows.columns,
        (F.col("run_no") + F.coalesce("_offset", F.lit(0))).alias("run_no"),
    )


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_order: tuple[str, str],
    version_order: tuple[str, str],
) -> DataFrame:
    """Join each fact to the latest version with the same key at or before the fact's time.

    Each order is a time column and a tie-breaking id. The version is added as the struct column
    `in_force`, null if there is none; null keys never match. Both sides are unioned into one
    ordered sequence per key, so a fact never matches more than one version.
    """
    order_by = ["_time", "_is_fact", "_id"]

    def build_sort_cols(time_col: str, tie_breaker: str, is_fact: bool) -> list[Column]:
        columns = (F.col(time_col), F.lit(is_fact), F.col(tie_breaker))
        return [column.alias(name) for column, name in zip(columns, order_by)]

    version = F.struct(*[name for name in versions.columns if name not in keys])
    merged = facts.select("*", *build_sort_cols(*fact_order, is_fact=True)).unionByName(
        versions.filter(all_present(*keys)).select(
            *keys,
            *build_sort_cols(*version_order, is_fact=False),
            version.alias("in_force"),
        ),
        allowMissingColumns=True,
    )
    forward_filled = look_back(
        merged, keys, order_by, {"in_force": nearest("in_force")}
    )
    return forward_filled.filter("_is_fact").drop(*order_by)
