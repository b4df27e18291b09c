"""Compute an iceberg cube: only the groups of a cube that meet a minimum support.

A full cube has a group for every subset of the dimensions and every combination of their values,
and nearly all of them are tiny. A group cannot be larger than any of its parents, so the cube is
built one dimension at a time with Apriori pruning (Agrawal and Srikant, 1994). A row counts toward
a group only if two of that group's parents are frequent, meaning they meet the minimum support.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize

MAX_DIMENSIONS = 31


def iceberg_cube(
    rows: DataFrame,
    dims: Sequence[str],
    measures: Sequence[Column],
    min_rows: int = 1,
    min_share: float = 0.0,
    size: str = "group_rows",
) -> DataFrame:
    """Return `aggregate_dimensions` groups with at least `min_rows` and `min_share` of all rows.

    Each group has its `total_level`, the `dims`, its row count in the column named by `size`, and
    the `measures`, which must be counts or sums. Null is treated as a regular dimension value.

    The input is shuffled once to build the base cells. Each level then aggregates those map-side,
    so only the partial aggregates of its candidate groups are shuffled.
    """
    if not 0 < len(set(dims)) == len(dims) <= MAX_DIMENSIONS:
        raise ValueError(f"name 1 to {MAX_DIMENSIONS} different dimensions, not {dims}")
    cells = materialize(
        rows.groupBy(*dims).agg(F.count("*").alias(size), *measures), "cube-cells"
    )
    measure_schema = cells.drop(*dims).schema
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_schema
    ]
    total_rows = cells.agg(F.sum(size)).first()[0] or 0
    min_support = max(min_rows, math.ceil(Fraction(str(min_share)) * total_rows))

    def find_frequent_groups(candidates: DataFrame) -> DataFrame:
        totals = candidates.groupBy(*_grouping_columns(dims, F.col("total_level"))).agg(
            *agg_exprs
        )
        return materialize(totals.filter(F.col(size) >= min_support), "cube-level")

    grand_total_level = 2 ** len(dims) - 1
    levels = [grand_total_level - 2**bit for bit in range(len(dims))]
    frequent_groups = [
        find_frequent_groups(_explode_levels(cells, [grand_total_level, *levels]))
    ]
    while True:
        frequent_levels = set(
            frequent_groups[-1].agg(F.collect_set("total_level")).first()[0]
        ).intersection(levels)
        levels = _candidate_child_levels(frequent_levels, len(dims))
        if not levels:
            return union_by_name(frequent_groups)
        frequent_groups.append(
            find_frequent_groups(_candidates(cells, dims, levels, frequent_groups[-1]))
        )


def with_parents(groups: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Join each `iceberg_cube` group to its parents, with one row per dimension it is grouped by.

    `parent` is a struct of the measures with that dimension rolled up. A parent is at least as
    large as its child, so it is never missing.
    """
    level, bit = F.col("total_level"), F.col("_bit")
    parent_measures = F.struct(*groups.drop("total_level", *dims).columns).alias(
        "parent"
    )
    parents = groups.select(F.struct(level, *dims).alias("_parent"), parent_measures)
    children = (
        groups.withColumn("_bit", F.explode(F.lit([2**i for i in range(len(dims))])))
        .filter(level.bitwiseAND(bit) == 0)
        .withColumn("_parent", F.struct(*_grouping_columns(dims, level + bit)))
    )
    return lookup_join(children, parents, ["_parent"], dims, how="inner").drop(
        "_bit", "_parent"
    )


def _grouping_columns(dims: Sequence[str], level: Column) -> list[Column]:
    """Return the grouping columns for `level`, nulling out the dimensions whose bit is set."""
    masked_dims = [
        F.when(level.bitwiseAND(2**bit) == 0, F.col(name)).alias(name)
        for bit, name in zip(reversed(range(len(dims))), dims)
    ]
    return [level.alias("total_level"), *masked_dims]


def _explode_levels(cells: DataFrame, levels: Collection[int]) -> DataFrame:
    return cells.withColumn("total_level", F.explode(F.lit(sorted(levels))))


def _parent_levels(level: int, n_dims: int) -> list[int]:
    """Return the levels with one fewer dimension; the first one rolls up the last dimension."""
    return [level + 2**bit for bit in range(n_dims) if not level & 2**bit]


def _candidate_child_levels(frequent_levels: set[int], n_dims: int) -> list[int]:
    """Return the levels with one more dimension whose parent levels all have a frequent group."""
    child_levels = {
        level - 2**bit
        for level in frequent_levels
        for bit in range(n_dims)
        if level & 2**bit
    }
    return [
        level
        for level in sorted(child_levels)
        if frequent_levels.issuperset(_parent_levels(level, n_dims))
    ]


def _candidates(
    cells: DataFrame,
    dims: Sequence[str],
    levels: Sequence[int],
    frequent_groups: DataFrame,
) -> DataFrame:
    """Explode each cell to the `levels` where its first and last parents are in `frequent_groups`.

    A cell is checked once against each first parent before being exploded to its child levels.
    """
    level = F.col("total_level")
    parents = frequent_groups.select(F.struct("total_level", *dims).alias("_parent"))

    def filter_by_frequent_parent(rows: DataFrame, parent_level: Column) -> DataFrame:
        keyed = rows.withColumn(
            "_parent", F.struct(*_grouping_columns(dims, parent_level))
        )
        return lookup_join(
            keyed, parents, ["_parent"], spread_by=dims, how="inner"
        ).drop("_parent")

    children_by_parent, last_parent_by_child = {}, {}
    for child in levels:
        first_parent, *_, last_parent_by_child[child] = _parent_levels(child, len(dims))
        children_by_parent.setdefault(first_parent, []).append(child)
    pruned_cells = filter_by_frequent_parent(
        _explode_levels(cells, children_by_parent), level
    )
    child_cells = pruned_cells.withColumn(
        "total_level", F.explode(_as_map(children_by_parent)[level])
    )
    return filter_by_frequent_parent(child_cells, _as_map(last_parent_by_child)[level])


def _as_map(mapping: dict[int, int | list[int]]) -> Column:
    return F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
