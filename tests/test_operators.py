"""Unit tests for the row, filter, code, aggregate, calendar and layout operators."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.functions.numbers import MONEY
from creditloom.operators import aggregates, calendar, cleaning, codes, filters, rows
from tests.support import assert_rows, make_df, rows_of, table


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    data = [("old", 1, 1), (None, 1, 2), (None, 1, 2)]
    versions_df = make_df(spark, "note string, id int, version int", data)
    assert rows.latest_per_key(
        versions_df, ["id"], ["version"], F.col("note") == "old"
    ).isEmpty()
    assert_rows(rows.latest_per_key(versions_df, ["id"], ["version"]), [(None, 1, 2)])


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    left_df = make_df(spark, "id int", [(1,), (1,), (1,), (None,)])
    right_df = make_df(spark, "id int", [(1,), (None,), (2,)])
    assert_rows(rows.diff_rows(left_df, right_df), [(1, "LEFT", 2), (2, "RIGHT", 1)])


def test_repeat_rows_expands_counts_across_blocks(spark):
    counts_df = make_df(
        spark, "name string, copies bigint", [("a", 7), ("b", 3), ("c", 0)]
    )
    expected = [("a", n) for n in range(1, 8)] + [("b", n) for n in range(1, 4)]
    assert_rows(rows.repeat_rows(counts_df, "copies", block=3), expected)


def test_quarantined_records_keep_raw_values_and_list_all_failed_rules(spark):
    raw_df = make_df(
        spark, "id int, amount string", [(1, " 5"), (2, "n/a"), (3, "500")]
    )
    rules = {
        "positive": F.col("amount") > 0,
        "small": F.col("amount") < 100,
        "any": F.lit(True),
    }
    validated_df = cleaning.validate_records(
        cleaning.clean_records(raw_df, {"amount": MONEY}), rules
    )
    assert_rows(cleaning.filter_valid_rows(validated_df), [(1, "5.00")])
    assert_rows(
        cleaning.filter_quarantined_rows(validated_df),
        [
            (2, None, ("n/a",), ("positive", "small")),
            (3, "500.00", ("500",), ("small",)),
        ],
    )
    assert_rows(
        cleaning.validation_summary(validated_df, rules),
        [("positive", 3, 1, 1 / 3), ("small", 3, 2, 2 / 3), ("any", 3, 0, 0.0)],
    )


# Synthetic SQL injection string, used only as test data.
SQL_INJECTION_VALUE = "x' OR '1'='1"
PROFILES = [(1, "north", 10), (2, SQL_INJECTION_VALUE, 20), (3, None, None)]


@pytest.mark.parametrize(
    ("criteria", "kept"),
    [
        ([], {1, 2, 3}),
        ([{"column": "region", "in": []}], set()),
        ([{"column": "region", "equals": SQL_INJECTION_VALUE}], {2}),
        ([{"column": "region", "equals": None}], set()),
        ([{"column": "score", "range": [10, 20]}], {1}),
        ([{"column": "score", "range": [None, None]}], {1, 2}),
        ([{"column": "score", "is_null": True}], {3}),
        (
            [
                {"column": "score", "is_null": False},
                {"column": "region", "in": ["north"]},
            ],
            {1},
        ),
    ],
)
def test_filter_by_profile_applies_criteria(spark, criteria, kept):
    profiles_df = make_df(spark, "id int, region string, score int", PROFILES)
    assert {
        row.id for row in filters.filter_by_profile(profiles_df, criteria).collect()
    } == kept


@pytest.mark.parametrize(
    "criterion",
    [
        {"column": "salary", "equals": 1},
        {"column": "region", "like": "n%"},
        {"column": "region"},
        {"column": "region", "in": "north"},
    ],
)
def test_malformed_criteria_are_rejected(spark, criterion):
    with pytest.raises(ValueError):
        filters.build_predicate([criterion], ["region"])


def test_daily_extract_includes_midnight_and_excludes_next_midnight(spark):
    times = ["2024-02-28 23:59:59.999999", "2024-02-29 00:00:00", "2024-03-01 00:00:00"]
    df = make_df(spark, "at timestamp_ntz", [(time,) for time in times])
    assert_rows(filters.extract_daily(df, "at", date(2024, 2, 29)), [(times[1],)])


@pytest.fixture(params=[codes.MAX_INLINE_ROWS, 1], ids=["inlined", "joined"])
def either_path(request, monkeypatch):
    monkeypatch.setattr(codes, "MAX_INLINE_ROWS", request.param)


def test_risk_tiers_include_lower_bound_and_resolve_overlaps_by_name(
    spark, either_path
):
    bounds = {"T4": (0, 2500), "T3": (2500, 5000), "T1": (4000, 10000), "T0": (9, 9)}
    band_rows = [
        {"risk_tier": tier, "lo": lo, "hi": hi} for tier, (lo, hi) in bounds.items()
    ]
    bands_df = table(spark, "tier_band", band_rows)
    expected = {"2499.99": "T4", "2500.00": "T3", "4000.00": "T1", "9.00": "T4"}
    expected |= dict.fromkeys(["10000.00", "-1.00", None], "UNTIERED")
    scores_df = make_df(
        spark, "risk_score decimal(18,2)", [(score,) for score in expected]
    )
    assert_rows(codes.assign_risk_tier(scores_df, bands_df), expected.items())


def test_status_code_lookup_requires_exact_match(spark, either_path):
    lookup_df = make_df(
        spark, "status_code string, status string", [("20", "YES"), ("通过", "YES")]
    )
    expected = [("20", "YES", False), ("通过", "YES", False)]
    expected += [("20 ", None, True), (None, None, False)]
    codes_df = make_df(spark, "code string", expected)
    assert_rows(
        codes.StatusMap(lookup_df).translate(codes_df, {"code": "status"}), expected
    )


def test_distinct_count_subtotals_match_cube(spark):
    df = make_df(
        spark,
        "member int, region string, segment string, draws bigint",
        [(1, "n", "x", 1), (1, "n", None, 2), (2, None, "x", 4), (None, "n", "x", 8)],
    )
    dims = ["region", "segment"]
    measures = [F.count_distinct("member"), F.sum("draws")]
    cube_df = aggregates.aggregate_dimensions(df, dims, measures)
    subtotals_df = aggregates.aggregate_with_distinct_counts(
        df, dims, aggregates.cube_grouping_sets(dims), "member"
    )
    assert rows_of(subtotals_df) == rows_of(cube_df)


def test_top_n_computes_share_of_group_total_and_breaks_ties(spark):
    data = [(None, n, 1) for n in range(90)] + [(None, 99, 10), ("b", 5, 2)]
    df = make_df(spark, "region string, id int, size int", data)
    assert_rows(
        aggregates.top_n_with_share(df, ["region"], "size", "id", 2),
        [(None, 1, 99, 10, 0.1), (None, 2, 0, 1, 0.01), ("b", 1, 5, 2, 1.0)],
    )


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(12) for _ in range(size)] for size in (1, 2, 3, 11, 200)
    }
    waits = [
        (size, wait) for size, values in groups.items() for wait in (*values, None)
    ]
    quantiles_df = aggregates.exact_quantiles(
        make_df(spark, "size int, wait int", waits),
        ["size"],
        "wait",
        {"median": 0.5, "p90": 0.9},
    )
    for size, observations, *quantiles in quantiles_df.collect():
        assert observations == size
        assert quantiles == pytest.approx(np.quantile(groups[size], [0.5, 0.9, 1]))


def test_daily_change_is_null_after_date_gap_and_month_to_date_resets(spark):
    days = [("2024-02-29", 5), ("2024-03-01", 10), ("2024-03-03", 30)]
    assert_rows(
        calendar.add_daily_change(
            make_df(spark, "day date, amount int", days), [], "day", "amount"
        ),
        [(*days[0], None, None, 5), (*days[1], 5, 1.0, 10), (*days[2], None, None, 40)],
    )


def test_roll_forward_fills_missing_dates_and_includes_opening_balance(spark):
    changes = {"2023-01-01": 5, "2024-03-02": -2, "2025-01-01": 9, None: 9}
    data = [("a", day, change) for day, change in changes.items()]
    balances_df = calendar.roll_forward(
        make_df(spark, "name string, report_date date, change int", data),
        calendar.create_series_keys(spark, "name", ["a", "b"]),
        F.lit([date(2024, 3, 1), date(2024, 3, 2)]),
        {"balance": F.col("change")},
    )
    assert_rows(
        balances_df,
        [
            ("2024-03-01", "a", 0, 5),
            ("2024-03-02", "a", -2, 3),
            ("2024-03-01", "b", 0, 0),
            ("2024-03-02", "b", 0, 0),
        ],
    )
