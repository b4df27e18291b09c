"""Test wait curves, repricing waves, segment search and cohorts against hand-computed and brute-force results."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from creditloom.operators import iceberg
from creditloom.operators.aggregates import aggregate_dimensions
from creditloom.operators.changepoints import segment_by_changepoints
from creditloom.plans.metrics.cohorts import repeat_borrowing_cohorts
from creditloom.plans.pricing import queries as pricing
from creditloom.plans.process import waits
from creditloom.plans.segments.search import search_segments, find_standout_segments
from creditloom.plans.sql_fragments import PRICE_CHANGES, RISK_TIER, TIERED_PROFILES
from tests.records import drawdowns
from tests.support import (
    assert_rows,
    connect_duckdb,
    make_df,
    rows_of,
    sample_folder,
    table,
)

START = datetime(2024, 3, 1)


def make_event_log(spark, *cases):
    """Build a process event log from cases given as lists of (stage, hours after `START`)."""
    events = [
        dict(case_id=case_id, stage=stage, ts=START + timedelta(hours=hour))
        for case_id, case in enumerate(cases)
        for stage, hour in case
    ]
    return table(spark, "process_event", events)


def test_wait_curves_match_expected_values(spark):
    events_df = make_event_log(
        spark,
        [("APPLY", 0), ("REVIEW", 1)],
        [("APPLY", 8), ("REVIEW", 11)],
        [("APPLY", 0), ("CLOSE", 2)],
        [("APPLY", 0), ("REVIEW", 5)],
        [("APPLY", 0)],
    )
    curves_df = waits.wait_curves(
        waits.stage_waits(events_df, START + timedelta(hours=10))
    )
    actual = (
        waits.evaluate_curves_at_horizons(curves_df, [0, 1, 2, 24])
        .filter("stage = 'REVIEW'")
        .collect()
    )
    # The second case is still at risk at hour 2. Going into hour 5, survival is 3/5 with two cases at risk.
    expected = [(0, 0, 0), (1, 0.2, 0), (2, 0.2, 0.2), (24, 0.5, 0.2)]
    assert [row[2:] for row in sorted(actual)] == [
        pytest.approx((hours, 5, 2, *shares, 5 * 3600)) for hours, *shares in expected
    ]


def test_stage_waits_handle_timestamp_ties_and_early_close(spark):
    events_df = make_event_log(
        spark,
        [("APPLY", 0), ("CLOSE", 1), ("REVIEW", 1)],
        [("APPLY", 0), ("CLOSE", 1), ("REVIEW", 2), ("SIGN", 1)],
        [("CLOSE", 0), ("APPLY", 1), ("CLOSE", 3)],
    )
    assert_rows(
        waits.stage_waits(events_df, START + timedelta(hours=3)).drop("start_date"),
        [
            (0, "REVIEW", 3600, "REACHED"),
            (0, "SIGN", 0, "CLOSED"),
            (1, "REVIEW", 3600, "CLOSED"),
            (1, "SIGN", 3600, "OPEN"),
            (2, "REVIEW", 7200, "CLOSED"),
        ],
    )


def test_slow_alert_fires_while_stalled_cases_are_still_open(spark, out):
    baseline = [
        [("APPLY", 24 * day), ("REVIEW", 24 * day + 1)]
        for day in range(3)
        for _ in range(40)
    ]
    stalled = [[("APPLY", 72), ("REVIEW", 73 if n < 5 else 99)] for n in range(40)]
    tables = {"process_event": make_event_log(spark, *baseline, *stalled)}
    sheets = waits.run_wait_curves(tables, out, START + timedelta(hours=75), [24])
    alerts = sorted(sheets["pace_alerts"].filter("stage = 'REVIEW'").collect())
    assert [row.alert for row in alerts] == ["NONE", "NONE", "NONE", "SLOW"]
    # A baseline one-hour wait ends in the 2047-4094 s bucket, with exposure of 1554 of its 2048 s.
    assert [row.expected for row in alerts[1:]] == pytest.approx(
        [40, 40, 5 + 35 * 2048 / 1554]
    )
    last_day_df = sheets["horizons"].filter("stage = 'REVIEW' AND open_cases > 0")
    assert_rows(last_day_df, [("2024-03-04", "REVIEW", 24, 40, 35, 0.125, 0.0, None)])


def period_cost(days, total_trials):
    trials, successes = (sum(day[n] for day in days) for n in (0, 1))
    counts = (successes, trials - successes)
    return 2 * math.log(total_trials) - 2 * sum(
        n * math.log(n / trials) for n in counts if n
    )


def test_changepoints_match_exhaustive_search(spark):
    rng = random.Random(0)
    # The first series has two segmentations with equal cost.
    series = [[(9, 0), (2, 1), (9, 9)], [(1, 1)], [(5, 0)] * 4]
    for _ in range(120):
        trials = rng.choices([1, 4, 30], k=rng.randint(2, 8))
        series.append(
            [(n, rng.choice([0, n // 2, n, rng.randint(0, n)])) for n in trials]
        )
    rows, expected = [], []
    for series_id, days in enumerate(series):
        candidate_splits, total_trials = range(1, len(days)), sum(
            trials for trials, _ in days
        )
        costs = {
            splits: sum(
                period_cost(days[a:b], total_trials)
                for a, b in pairwise([0, *splits, len(days)])
            )
            for num_splits in range(len(days))
            for splits in combinations(candidate_splits, num_splits)
        }
        best_splits = next(
            splits for splits in costs if costs[splits] <= min(costs.values()) + 1e-6
        )
        for day_index, counts in enumerate(days):
            rows.append((series_id, str(date(2024, 1, 1 + 3 * day_index)), *counts))
            expected.append(
                (*rows[-1], 1 + sum(split <= day_index for split in best_splits))
            )
    daily_df = make_df(
        spark, "name int, day date, trials bigint, successes bigint", rows[::-1]
    )
    assert_rows(
        segment_by_changepoints(daily_df, ["name"], "day", "successes", "trials"),
        expected,
    )


def reference_periods(days):
    """Yield the optimal periods for a series of daily (comparisons, raises, total increase, date) tuples."""
    total_comparisons, total_raises = (sum(day[n] for day in days) for n in (0, 1))

    @cache
    def segment_prefix(end):
        prefixes = [
            (segment_prefix(start), period_cost(days[start:end], total_comparisons))
            for start in range(end)
        ]
        candidates = [
            (cost + last_cost, (*ends, end)) for (cost, ends), last_cost in prefixes
        ] or [(0, (0,))]
        return min(candidates, key=lambda x: (round(x[0], 6), len(x[1]), x[1]))

    for period_no, (start, end) in enumerate(
        pairwise(segment_prefix(len(days))[1]), start=1
    ):
        n, raises, increase_bp = (
            sum(day[i] for day in days[start:end]) for i in range(3)
        )
        metrics = (
            n,
            raises,
            raises / n,
            pytest.approx(float(increase_bp) / raises) if raises else None,
        )
        yield period_no, days[start][3], days[end - 1][
            3
        ], *metrics, raises * total_comparisons > total_raises * n


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_repricing_waves_match_reference(spark, awkward_folder, tables):
    folder = sample_folder("sf0.1") if tables == "sample" else awkward_folder
    series = defaultdict(list)
    daily_sql = f"""
        SELECT product, {RISK_TIER}, count(*), count(*) FILTER (change_bp > 0),
               sum(greatest(change_bp, 0)), biz_date
        FROM {PRICE_CHANGES} LEFT JOIN {TIERED_PROFILES} USING (customer_id)
        WHERE change_bp IS NOT NULL GROUP BY ALL ORDER BY 1, 2, biz_date"""
    with connect_duckdb(folder) as connection:
        for row in connection.sql(daily_sql).fetchall():
            series[row[:2]].append(row[2:])
    expected = [
        (*key, *period)
        for key, days in series.items()
        for period in reference_periods(days)
    ]
    assert (
        sorted(map(tuple, pricing.repricing_waves(spark, folder).collect())) == expected
    )
    assert tables != "sample" or any(period[-1] for period in expected)


DIMS = list("abcdef")


@pytest.fixture(scope="module")
def facts(spark):
    rng = random.Random(1)
    values = [None, *range(39)]
    weights = [1 / (1 + rank) ** 1.5 for rank in range(40)]
    rows = [(*rng.choices(values, weights, k=6), n % 7) for n in range(3000)]
    return make_df(spark, ", ".join(f"{name} int" for name in (*DIMS, "value")), rows)


def test_iceberg_cube_matches_filtered_cube_and_prunes_candidates(facts, monkeypatch):
    candidate_counts = []
    find_candidates = iceberg._candidates

    def find_candidates_spy(*args):
        candidates_df = find_candidates(*args)
        candidate_counts.append(
            candidates_df.select(*iceberg._grouping_columns(DIMS, F.col("total_level")))
            .distinct()
            .count()
        )
        return candidates_df

    monkeypatch.setattr(iceberg, "_candidates", find_candidates_spy)
    measure = F.sum("value").alias("total")
    cube_df = aggregate_dimensions(
        facts, DIMS, [F.count("*").alias("group_rows"), measure]
    )
    iceberg_df = iceberg.iceberg_cube(
        facts, DIMS, [measure], min_rows=5, min_share=0.009
    )
    assert rows_of(iceberg_df) == rows_of(cube_df.filter("group_rows >= 27"))
    assert len(candidate_counts) >= 3 and sum(candidate_counts) < cube_df.count() / 4


def test_iceberg_cube_is_full_or_empty_at_extreme_thresholds(facts):
    cube_df = aggregate_dimensions(facts, DIMS[:3], [F.count("*")])
    assert rows_of(iceberg.iceberg_cube(facts, DIMS[:3], [])) == rows_of(cube_df)
    assert iceberg.iceberg_cube(facts, DIMS, [], min_rows=3001).collect() == []


def test_standouts_include_only_coarsest_explanatory_segments(spark):
    # The drawdown rate is 80% where a = 0 and 20% elsewhere. b is noise, and c duplicates a.
    rows = [
        (n % 3, n % 2, n % 3, "APPROVED", int(n % 5 < (1 if n % 3 else 4)))
        for n in range(900)
    ]
    applications_df = make_df(
        spark, "a int, b int, c int, status string, draws int", rows
    )
    standouts_df = find_standout_segments(
        search_segments(applications_df, DIMS[:3]), DIMS[:3]
    )
    assert_rows(
        standouts_df.filter("z_score > 0").select(*DIMS[:3], "lift"),
        [(0, None, None, 2.0), (None, None, 0, 2.0)],
    )


def test_cohorts_match_expected_values(spark):
    drawdowns_df = drawdowns(
        spark,
        {"customer_id": 1, "draw_date": "2023-12-31"},
        {"customer_id": 1, "draw_date": "2023-12-31", "renews_id": 1, "amount": 4},
        {"customer_id": 2, "draw_date": "2023-12-01"},
        {"customer_id": 2, "draw_date": "2024-02-01", "product": "B", "amount": None},
        {"customer_id": 1, "draw_date": "2024-02-29", "amount": -1},
        {"customer_id": 3, "draw_date": "2024-05-01", "status": "FAILED"},
    )
    assert_rows(
        repeat_borrowing_cohorts(drawdowns_df),
        [
            ("2023-12-01", "A", 0, 2, 1, 0, 1, "4.00", 0.5, 1),
            ("2023-12-01", "A", 1, 2, 0, 0, 0, "0.00", 0.0, 1),
            ("2023-12-01", "A", 2, 2, 2, 1, 0, "-1.00", 1.0, 2),
        ],
    )
