"""Fetch rows by key from a large history table, using range pruning to avoid a full scan.

A join has to read a row to rule it out. However, ids mostly increase over time, so the keys of a
nightly batch fall into a few ranges, as do the keys of each file. A predicate on those ranges is
pushed down to the scan, where Parquet statistics skip the row groups and pages outside them.

The join still determines the result, so no rows are lost if a table is not clustered by key, but
pruning has no benefit either. This applies to raw extracts, where each file mixes old and new ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.joins import semi_join
from creditloom.runtime import fits_broadcast

# Inclusive lower and upper bounds of a key range.
KeyRange = tuple[int, int]

MAX_RANGES = 32

# Keys are grouped into approximately this many equal-width buckets.
_NUM_BUCKETS = 1024
# Repeat with narrower buckets if the last iteration shrank the ranges by at least this factor.
_REFINEMENT_THRESHOLD = 8


def range_pruned_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Run `semi_join` with range pruning. `keys` must be one materialized integer column."""
    return semi_join(rows.filter(build_pruning_predicate(rows, keys)), keys)


def build_pruning_predicate(rows: DataFrame, keys: DataFrame) -> Column:
    """Build a pushdown predicate that holds for all `rows` matching the materialized `keys`.

    Pruning is skipped if `rows` is within the broadcast threshold, since scanning it is faster
    than computing the ranges.
    """
    (key,) = keys.columns
    return (
        F.lit(True)
        if fits_broadcast(rows)
        else in_key_ranges(key, covering_ranges(keys, key))
    )


def in_key_ranges(key: str, ranges: Sequence[KeyRange]) -> Column:
    """Build a predicate that checks whether the bare column `key` is in any of the `ranges`."""
    return reduce(or_, [F.col(key).between(*bounds) for bounds in ranges], F.lit(False))


def covering_ranges(
    keys: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> list[KeyRange]:
    """Return up to `max_ranges` sorted ranges that cover all non-null keys and skip the widest gaps.

    Only each bucket's min and max key are collected, about a thousand pairs regardless of the
    number of keys. An outlier key makes the buckets wide, so the ranges are refined iteratively.
    """
    if max_ranges < 1:
        raise ValueError("max_ranges must be at least 1")
    non_null_keys = keys.select(key).filter(F.col(key).isNotNull())
    min_max_aggs = F.min(key), F.max(key)
    min_key, max_key = non_null_keys.agg(*min_max_aggs).first()
    if min_key is None:
        return []
    covered_size = max_key - min_key + 1
    while True:
        bucket_width = covered_size // _NUM_BUCKETS + 1
        buckets = (
            non_null_keys.groupBy(F.call_function("div", key, F.lit(bucket_width)))
            .agg(*min_max_aggs)
            .collect()
        )
        ranges = merge_closest_ranges(
            sorted((first, last) for _, first, last in buckets), max_ranges
        )
        previous_size = covered_size
        covered_size = sum(last - first + 1 for first, last in ranges)
        if (
            bucket_width == 1
            or covered_size == len(ranges)
            or covered_size * _REFINEMENT_THRESHOLD > previous_size
        ):
            return ranges


def merge_closest_ranges(ranges: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge ascending, disjoint `ranges` into at most `max_ranges`, minimizing the total width."""

    def gap_before(index: int) -> int:
        return ranges[index][0] - ranges[index - 1][1] - 1

    split_indices = heapq.nlargest(
        max_ranges - 1, filter(gap_before, range(1, len(ranges))), gap_before
    )
    boundaries = [0, *sorted(split_indices), len(ranges)]
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(boundaries)
    ]
