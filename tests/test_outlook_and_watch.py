"""Test open-case forecasts and CUSUM detection against hand-computed values and backtests."""

import math
import random
from datetime import date, datetime, timedelta
from statistics import median

import pytest
from pyspark.sql import functions as F

from creditloom.operators.cusum import detect_rate_increase
from creditloom.plans.process.outlook import (
    OUTLOOK_HORIZON,
    open_case_outlook,
    run_case_outlook,
)
from creditloom.plans.process.waits import stage_waits
from creditloom.sources.tables import ParquetTables
from tests.support import make_df, sample_folder

START_DATE = date(2024, 1, 1)


def collect_watch_rows(spark, *series, **cusum_options):
    rows = [
        (START_DATE + timedelta(day), series_id, *pair)
        for series_id, counts in enumerate(series)
        for day, pair in enumerate(counts)
    ]
    daily_df = make_df(
        spark, "day date, series int, raised bigint, compared bigint", rows
    )
    cusum_df = detect_rate_increase(
        daily_df, ["series"], "day", "raised", "compared", **cusum_options
    )
    return sorted(cusum_df.collect())


def test_outlook_matches_hand_computed_probabilities(spark):
    reviews = [(1, "REACHED"), (2, "OPEN"), (3, "REACHED"), (4, "OPEN"), (5, "CLOSED")]
    reviews += [(9, "REACHED")]
    waits_by_stage = {"REVIEW": reviews, "SIGN": [(1, "REACHED"), (7, "OPEN")]}
    rows = [
        (n, stage, START_DATE, 60 * n + 59, outcome)
        for stage in waits_by_stage
        for n, outcome in waits_by_stage[stage]
    ]
    schema = (
        "case_id bigint, stage string, start_date date, seconds bigint, ending string"
    )
    stages = ("APPLY", *waits_by_stage)
    outlook_df = open_case_outlook(
        make_df(spark, schema, rows), timedelta(minutes=2), stages
    )
    probabilities = {row.minutes: row[-3:] for row in outlook_df.collect()}
    # At minute 2, the probability of passing within the horizon is 1/4 (one of four at risk).
    # Half of the remaining 3/4 pass eventually.
    assert probabilities == {
        2: pytest.approx((1 / 4, 5 / 8, 5 / 16)),
        4: pytest.approx((0, 1 / 2, 1 / 4)),
        7: (0, 0, 0),
    }


def test_outlook_predicts_next_day_pass_counts(spark, out):
    tables = ParquetTables(spark, sample_folder("sf0.1"))
    as_of = datetime(2024, 3, 20, 18)
    reports = run_case_outlook(tables, out, as_of)
    reached_df = stage_waits(tables["process_event"], as_of + OUTLOOK_HORIZON).filter(
        F.col("ending") == "REACHED"
    )
    newly_reached_df = reached_df.join(
        reports["outlook"], ["case_id", "stage"], "left_semi"
    )
    actual_counts = dict(newly_reached_df.groupBy("stage").count().collect())
    assert len(actual_counts) == 3
    for forecast in reports["expected_flow"].collect():
        assert (
            abs(actual_counts[forecast.stage] - forecast.pass_soon_cases)
            < 4 * forecast.pass_soon_deviation
        )


def test_cusum_statistic_matches_hand_computed_values(spark):
    rows = collect_watch_rows(
        spark, [(2, 9), (9, 10), (0, 20), (9, 9)], days_per_false_alarm=60
    )
    day2_cusum = 9 * math.log(2) - 10 * math.log(1.25)
    day4_cusum = 9 * math.log(2 / (1 + 11.5 / 40))
    assert [row.usual_share for row in rows] == [None, 2.5 / 10, 11.5 / 20, 11.5 / 40]
    assert [row.evidence for row in rows] == pytest.approx(
        [0, day2_cusum, 0, day4_cusum], abs=1e-6
    )
    assert [row.rising_since for row in rows] == [None, rows[1].day, None, rows[3].day]
    assert max(day2_cusum, day4_cusum) < math.log(60) and not any(
        row.alarm for row in rows
    )


def test_cusum_detects_small_increases_within_days_with_few_false_alarms(spark):
    rng = random.Random(0)
    rates = [0.2] * 100 + [0.33] * 20
    series = [
        [(rng.binomialvariate(50, rate), 50) for rate in rates] for _ in range(300)
    ]
    rows = collect_watch_rows(spark, *series)
    first_alarms = {row.series: row for row in reversed(rows) if row.alarm}.values()
    change_date = START_DATE + timedelta(100)
    true_positives = [alarm for alarm in first_alarms if alarm.day >= change_date]
    assert (
        len(first_alarms) >= 0.99 * len(series)
        and len(first_alarms) - len(true_positives) <= len(series) * 100 / 365
    )
    assert median((alarm.day - change_date).days for alarm in true_positives) <= 3
    assert (
        median(abs((alarm.rising_since - change_date).days) for alarm in true_positives)
        <= 1
    )
    assert (
        collect_watch_rows(spark, *[counts[:104] for counts in series])
        == rows[: 104 * len(series)]
    )


def test_cusum_rejects_odds_ratio_below_one(spark):
    with pytest.raises(ValueError, match="above 1"):
        collect_watch_rows(spark, odds_ratio=0.5)
