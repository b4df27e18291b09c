"""Compare approximate counts and quantiles with exact values on inputs exceeding sketch capacity."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.plans.metrics import queries as metrics
from creditloom.plans.metrics import trends
from creditloom.plans.process import log_health
from creditloom.plans.process import queries as process
from tests.support import connect_duckdb, rows_of


def assert_is_quantile(estimate, values, probability):
    values = np.asarray(values)
    assert estimate in values
    assert (values <= estimate).mean() >= probability - 0.005
    assert (values < estimate).mean() <= probability + 0.005


def assert_delay_quantiles(row, delays):
    assert (row.deliveries, row.max_ms) == (len(delays), max(delays))
    for name, probability in log_health.DELAY_QUANTILES.items():
        assert_is_quantile(row[name], delays, probability)


def test_active_applicant_counts_are_exact_within_sketch_capacity(
    spark, awkward_folder
):
    exact = connect_duckdb(awkward_folder).sql("""SELECT d.biz_date::TEXT, d.product,
                  count(DISTINCT customer_id) FILTER (d.biz_date - c.biz_date < 7),
                  count(DISTINCT customer_id)
           FROM (SELECT DISTINCT biz_date, product FROM credit_application) d
           JOIN credit_application c
             ON c.product = d.product AND d.biz_date - c.biz_date BETWEEN 0 AND 29
           GROUP BY ALL""")
    estimated = rows_of(metrics.approx_active_applicants(spark, awkward_folder))
    assert sorted(estimated.elements()) == sorted(exact.fetchall())


def test_large_applicant_counts_are_within_tolerance_and_ignore_duplicates(
    spark, tmp_path
):
    day_offset = (F.col("id") / 50_000).cast("int")
    applications_df = spark.range(500_000).select(
        (F.col("id") - day_offset * 25_000).alias("customer_id"),
        F.date_add(F.lit(date(2024, 3, 1)), day_offset).alias("biz_date"),
        F.lit("A").alias("product"),
    )

    def estimate_applicants(df, output_name):
        tables = {"credit_application": df}
        sketches = trends.run_applicant_sketches(tables, str(tmp_path / output_name))
        return sorted(trends.active_applicants(sketches.read()).collect())

    estimates = estimate_applicants(applications_df, "once")
    for days, row in enumerate(estimates, start=1):
        assert row.applicants_7d == pytest.approx(25_000 * (min(days, 7) + 1), rel=0.05)
        assert row.applicants_30d == pytest.approx(25_000 * (days + 1), rel=0.05)
    assert (
        estimate_applicants(
            applications_df.union(applications_df).repartition(3), "twice"
        )
        == estimates
    )


def test_log_delay_quantiles_on_edge_case_data(spark, awkward_folder):
    exact = connect_duckdb(awkward_folder).sql(
        """SELECT ts::DATE, stage, list(floor(date_diff('microsecond', ts, logged_at) / 1000))
           FROM process_event WHERE ts IS NOT NULL GROUP BY ALL"""
    )
    delays = {(day, stage): values for day, stage, values in exact.fetchall()}
    for row in process.approx_log_delay(spark, awkward_folder).collect():
        assert_delay_quantiles(row, delays.pop((row.event_date, row.stage)))
    assert not delays


def test_log_delay_quantiles_on_high_volume_day(spark):
    delay = F.make_dt_interval(secs=F.col("id") * 7919 % 100_003)
    ts = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    events_df = spark.range(300_000, numPartitions=16).withColumns(
        {"ts": ts, "logged_at": ts + delay, "stage": F.lit("APPLY")}
    )
    assert_delay_quantiles(
        log_health.log_delay(events_df).first(),
        np.arange(300_000) * 7919 % 100_003 * 1000,
    )


def assert_noisy_cases(actual_rows, exact_counts):
    """Check the reported noisy cases against exact row counts.

    `exact_counts` maps (day, case ID) to (rows for the case, total rows for the day).
    """
    reported = {(row.event_date, row.case_id): row for row in actual_rows}
    for key, (case_rows, day_rows) in exact_counts.items():
        assert key in reported or case_rows < 0.02 * day_rows
    for key, row in reported.items():
        case_rows, day_rows = exact_counts[key]
        assert row.day_rows == day_rows
        assert case_rows >= 0.01 * day_rows >= abs(row.estimated_rows - case_rows)


def test_noisy_cases_on_edge_case_data(spark, awkward_folder):
    exact = connect_duckdb(awkward_folder).sql(
        """SELECT ts::DATE AS day, case_id, count(*), sum(count(*)) OVER (PARTITION BY day)
           FROM process_event WHERE ts IS NOT NULL AND case_id IS NOT NULL GROUP BY day, case_id"""
    )
    exact_counts = {row[:2]: row[2:] for row in exact.fetchall()}
    assert_noisy_cases(
        process.approx_noisy_cases(spark, awkward_folder).collect(), exact_counts
    )


@pytest.mark.parametrize(
    "spread", [False, True], ids=["in one stretch", "spread evenly"]
)
def test_noisy_cases_at_threshold_with_high_cardinality(spark, spread):
    bucket = F.col("id") % 1000 if spread else F.floor(F.col("id") / 200)
    case_col = (
        F.when(bucket < 20, -1)
        .when(bucket < 29, -2)
        .when(bucket < 362, -3)
        .otherwise(F.col("id"))
    )
    events_df = spark.range(200_000, numPartitions=16).select(
        case_col.alias("case_id"),
        F.lit("2024-03-01 00:00:00").cast("timestamp_ntz").alias("ts"),
    )
    rows_per_case = {-1: 4000, -2: 1800, -3: 66_600}
    exact_counts = {
        (date(2024, 3, 1), case_id): (n, 200_000)
        for case_id, n in rows_per_case.items()
    }
    assert_noisy_cases(log_health.noisy_cases(events_df).collect(), exact_counts)
