"""Tests that key-range pruning returns all matching rows while skipping most of a sorted table."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.operators.checksums import RangeTree
from creditloom.operators.key_ranges import (
    merge_closest_ranges,
    covering_ranges,
    range_pruned_semi_join,
)
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    make_df,
    count_scanned_rows,
    settings,
)

LEAST, GREATEST = -(2**63), 2**63 - 1


def ids(spark, values):
    return make_df(spark, "id bigint", [(value,) for value in values])


@given(st.sets(st.integers(-40, 40), min_size=1, max_size=9), st.integers(1, 4))
def test_merged_ranges_cover_keys_with_minimal_total_width(keys, max_ranges):
    keys = sorted(keys)
    ranges = merge_closest_ranges([(key, key) for key in keys], max_ranges)
    min_width = min(
        sum(
            keys[end - 1] - keys[start] + 1
            for start, end in pairwise([0, *splits, len(keys)])
        )
        for num_splits in range(max_ranges)
        for splits in combinations(range(1, len(keys)), num_splits)
    )
    assert (
        len(ranges) <= max_ranges
        and sum(upper - lower + 1 for lower, upper in ranges) == min_width
    )
    assert all(any(lower <= key <= upper for lower, upper in ranges) for key in keys)


def test_outlier_keys_do_not_widen_covering_ranges(spark):
    keys_df = ids(
        spark, [LEAST, None, *range(-5, 300), 7, *range(90_000, 90_400), GREATEST]
    )
    expected = [(LEAST, LEAST), (-5, 299), (90_000, 90_399), (GREATEST, GREATEST)]
    assert covering_ranges(keys_df, "id") == expected
    assert covering_ranges(keys_df, "id", max_ranges=1) == [(LEAST, GREATEST)]
    assert (
        covering_ranges(ids(spark, [None]), "id")
        == covering_ranges(ids(spark, []), "id")
        == []
    )


def test_semi_join_scans_only_files_with_matching_keys(spark, out):
    spark.range(0, 40_000, numPartitions=40).write.parquet(out)
    lookup_keys = [17, *range(25_100, 25_200), 39_999]
    with settings(spark, NO_BROADCAST):
        matched_df = range_pruned_semi_join(
            spark.read.parquet(out), ids(spark, [*lookup_keys, 17, None, 10**15])
        )
        assert_rows(matched_df, [(key,) for key in lookup_keys])
        assert count_scanned_rows(matched_df, out) == 3000
        assert (
            range_pruned_semi_join(spark.read.parquet(out), ids(spark, [])).collect()
            == []
        )


def test_semi_join_returns_all_matches_when_range_limit_is_exceeded(spark):
    lookup_keys = [n**3 for n in range(-100, 100)]
    with settings(spark, NO_BROADCAST):
        matched_df = range_pruned_semi_join(
            spark.range(-(10**6), 10**6), ids(spark, lookup_keys)
        )
        assert_rows(matched_df, [(key,) for key in lookup_keys])


def test_checksum_diff_rescans_only_files_with_mismatched_ranges(spark, out):
    entries_df = spark.range(0, 20_000, numPartitions=20)
    tree = RangeTree("id")
    entries_df.withColumn("is_off", F.lit(False)).write.parquet(f"{out}/left")
    entries_df.withColumn("is_off", F.col("id").isin(2_511, 17_500)).write.parquet(
        f"{out}/right"
    )
    input_dfs = [spark.read.parquet(f"{out}/{side}") for side in ("left", "right")]
    diff_df = tree.differing_rows(
        *input_dfs, tree.compare(*map(tree.checksums, input_dfs))
    )
    assert_rows(diff_df.select("id"), [(2_511,), (17_500,)] * 2)
    assert count_scanned_rows(diff_df, out) == 4000
