"""Tests that skew-aware operators split hot keys and match naive reference implementations."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from creditloom.functions.columns import differs
from creditloom.operators import sequences
from creditloom.operators.funnel import compute_stage_times
from creditloom.operators.joins import lookup_join, outer_join
from creditloom.operators.ranges import RangeSum, range_totals
from creditloom.operators.skew import find_hot_keys
from tests.support import (
    NO_BROADCAST,
    assert_rows,
    make_df,
    physical_plan,
    rows_of,
    settings,
)

SCHEMA = "key string, time int, id bigint, value int"
ORDER = ["time", "id"]


def make_rows(hot_keys):
    rng = random.Random(1)
    keys = [*hot_keys * 60, *map(str, range(60))]
    values = [None, None, None, -2, 1, 1, 3]
    return [
        (rng.choice(keys), rng.randrange(40), n, rng.choice(values))
        for n in range(1500)
    ]


@pytest.fixture(params=[[], ["pool", None]], ids=["even", "skewed"])
def rows(request):
    """Rows with tied times and null values; when skewed, "pool" and null keys each cover about a third."""
    return make_rows(request.param)


def group_rows_by_key(rows):
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        by_key[row[0]].append(row)
    return by_key.values()


def test_find_hot_keys_detects_only_skewed_keys(spark):
    skewed_df = make_df(spark, SCHEMA, make_rows(["pool", None]))
    hot_keys = find_hot_keys(skewed_df, ["key"])
    assert set(rows_of(skewed_df.filter(hot_keys.is_hot()), "key")) == {
        ("pool",),
        (None,),
    }
    assert not find_hot_keys(make_df(spark, SCHEMA, make_rows([])), ["key"])
    assert not find_hot_keys(make_df(spark, SCHEMA, []), ["key"])


@pytest.mark.parametrize("pooled", [[7], [7, None], [None]])
def test_hot_key_filter_is_pushed_down(spark, out, pooled):
    ids = pooled * 500 + [None, *range(100, 300)]
    make_df(spark, "id bigint", zip(ids)).write.parquet(out)
    df = spark.read.parquet(out)
    is_hot = find_hot_keys(df, ["id"]).is_hot()
    assert_rows(df.select("id", is_hot), [(key, key in pooled) for key in ids])
    pushed_filters = physical_plan(df.filter(is_hot)).split("PushedFilters:")[1]
    assert ("EqualTo(id,7)" if 7 in pooled else "IsNull(id)") in pushed_filters


def test_slicing_and_salting_split_hot_key_with_identical_timestamps(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    time = F.lit("2024-01-01 00:00:00.000123").cast("timestamp_ntz")
    df = spark.range(60_000, numPartitions=32).withColumns({"key": key, "time": time})
    hot_keys = find_hot_keys(df, ["key"], ORDER)
    salted_dfs = [
        df.withColumn("piece", hot_keys.salt(salt_columns))
        for salt_columns in (["id"], [])
    ]
    for split_df in (hot_keys.with_slice(df, "piece"), *salted_dfs):
        max_group_size = (
            split_df.groupBy("key", "piece").count().agg(F.max("count")).first()[0]
        )
        assert max_group_size < 0.05 * 60_000


@pytest.mark.parametrize("ahead", [False, True], ids=["back", "ahead"])
def test_running_aggregates_match_reference(spark, rows, ahead):
    expected = []
    for sequence in group_rows_by_key(rows):
        seen = []
        for row in reversed(sequence) if ahead else sequence:
            expected.append(
                (*row, *((sum(seen), max(seen), seen[-1]) if seen else [None] * 3))
            )
            seen += [row[3]] if row[3] is not None else []
    aggregates = {
        "total": sequences.total("value"),
        "highest": sequences.highest("value"),
        "nearest": sequences.nearest("value"),
    }
    window_fn = sequences.look_ahead if ahead else sequences.look_back
    assert_rows(
        window_fn(make_df(spark, SCHEMA, rows), ["key"], ORDER, aggregates), expected
    )


def test_look_back_forward_fills_across_all_null_slices(spark):
    df = make_df(
        spark, SCHEMA, [("pool", 0, n, 7 if n == 0 else None) for n in range(1000)]
    )
    filled_df = sequences.look_back(
        df, ["key"], ORDER, {"last": sequences.nearest("value")}
    )
    assert rows_of(filled_df, "last") == {(None,): 1, (7,): 999}


@pytest.mark.parametrize("column", [1, 3], ids=["long runs", "short runs with nulls"])
def test_run_numbers_match_reference(spark, rows, column):
    expected = []
    for sequence in group_rows_by_key(rows):
        run_no = 0
        for previous, row in zip([sequence[0], *sequence], sequence):
            run_no += previous[column] != row[column]
            expected.append((*row, run_no))
    df = make_df(spark, SCHEMA, rows)
    numbered_df = sequences.number_runs(df, ["key"], ORDER, df.columns[column], differs)
    assert_rows(numbered_df, expected)


def test_range_totals_match_reference(spark, rows):
    frames = {"before": (-5, -1), "around": (-5, 2), "here": (0, 0)}

    def sum_in_frame(sequence, time, lower, upper):
        return sum(row[3] or 0 for row in sequence if lower <= row[1] - time <= upper)

    expected = [
        (*row, *[sum_in_frame(sequence, row[1], *bounds) for bounds in frames.values()])
        for sequence in group_rows_by_key(rows)
        for row in sequence
    ]
    range_sums = {name: RangeSum("value", *bounds) for name, bounds in frames.items()}
    assert_rows(
        range_totals(make_df(spark, SCHEMA, rows), ["key"], "time", range_sums),
        expected,
    )


def test_stage_times_match_reference(spark, rows):
    steps = [3, -2, 1, 3]
    expected = []
    for sequence in group_rows_by_key(rows):
        stage_times = [0]
        for step in steps:
            candidates = (
                []
                if stage_times[-1] is None
                else [r for r in sequence if r[1] >= stage_times[-1]]
            )
            stage_times.append(
                min((row[1] for row in candidates if row[3] == step), default=None)
            )
        expected += (
            [(sequence[0][0], *stage_times[1:])] if sequence[0][0] is not None else []
        )
    stages = {f"stage_{n}": F.col("value") == step for n, step in enumerate(steps)}
    assert_rows(
        compute_stage_times(make_df(spark, SCHEMA, rows), "key", "time", stages),
        expected,
    )


def test_as_of_join_matches_reference(spark, rows):
    facts, versions = rows[:1200], rows[1200:]

    def find_effective_version(fact):
        candidates = [
            v[1:] for v in versions if fact[0] and v[0] == fact[0] and v[1] <= fact[1]
        ]
        return max(candidates, default=None)

    input_dfs = [make_df(spark, SCHEMA, side) for side in (facts, versions)]
    joined_df = sequences.as_of_join(
        *input_dfs, ["key"], ("time", "id"), ("time", "id")
    )
    assert_rows(joined_df, [(*fact, find_effective_version(fact)) for fact in facts])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_without_broadcast_matches_native_join(spark, rows, how):
    facts_df = make_df(spark, SCHEMA, rows)
    lookup_df = make_df(
        spark,
        "key string, name string",
        [("pool", "p"), ("3", "three"), (None, "none")],
    )
    with settings(spark, NO_BROADCAST):
        assert rows_of(
            lookup_join(facts_df, lookup_df, ["key"], ["id"], how)
        ) == rows_of(facts_df.join(lookup_df, "key", how))


def test_lookup_join_prefilters_large_dimension_with_semi_join(spark):
    facts_df = make_df(spark, "id bigint", [(7,), (7,), (-1,), (None,)])
    dimension_df = spark.range(2_000_000).withColumn(
        "square", F.col("id") * F.col("id")
    )
    joined_df = lookup_join(facts_df, dimension_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in physical_plan(joined_df)
    assert_rows(joined_df, [(7, 49), (7, 49), (-1, None), (None, None)])


def test_salted_lookup_join_matches_int_and_bigint_keys(spark):
    facts_df = spark.range(1000).withColumn("key", F.lit(5).cast("bigint"))
    with settings(spark, NO_BROADCAST):
        joined_df = lookup_join(
            facts_df,
            make_df(spark, "key int, name string", [(5, "five")]),
            ["key"],
            ["id"],
        )
        assert rows_of(joined_df, "name") == {("five",): 1000}


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_join_matches_native_join_with_condition_in_on_clause(spark, rows, how):
    keys = ["pool", "pool", "3", "absent", None]
    left_df = make_df(
        spark, "key string, line int", [(key, n) for n, key in enumerate(keys)]
    )
    right_df = make_df(spark, SCHEMA, rows + [("pool", 0, 0, 1)] * 300)
    expected_df = left_df.select(F.struct("*").alias("left")).join(
        right_df.select(F.struct("*").alias("right")),
        (F.col("left.key") == F.col("right.key")) & (F.col("right.value") > 0),
        how,
    )
    assert rows_of(
        outer_join(left_df, right_df, ["key"], how, F.col("value") > 0)
    ) == rows_of(expected_df)
