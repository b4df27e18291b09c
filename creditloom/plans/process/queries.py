"""Process monitoring queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.plans.process import flow, log_health, monitor, outlook, stages, waits
from creditloom.plans.process.monitor import MAX_WAIT
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import ParquetTables

AS_OF = datetime(2024, 4, 30, 18)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["process_event"]


def process_monitor(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Run the process monitor and return the ordered funnel for each day's new cases."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "process-monitor")
    return monitor.run_process_monitor(tables, out, as_of, max_wait)["funnel"]


def process_workbooks(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_wait: timedelta = MAX_WAIT,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Export the funnel, stage times and stuck counts to daily Excel workbooks and read them back."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "process-workbooks")
    return monitor.run_process_workbooks(tables, out, as_of, max_wait, days)


def stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each case reached each stage."""
    return stages.stage_times(_read_events(spark, data_dir)).drop("closed_at")


def stage_durations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the median, 90th percentile and maximum wait time per stage and day."""
    events = stages.filter_events_as_of(_read_events(spark, data_dir), as_of)
    return stages.stage_durations(stages.stage_times(events))


def stage_wait_curves(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    horizon_hours: Sequence[int] = waits.HORIZON_HOURS,
) -> DataFrame:
    """Estimate pass and drop-out rates per stage at each horizon, treating open cases as censored."""
    curves = waits.wait_curves(waits.stage_waits(_read_events(spark, data_dir), as_of))
    return waits.evaluate_curves_at_horizons(curves, horizon_hours)


def stage_pace_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag days when a stage was slower or faster than in previous weeks, including open cases."""
    return waits.pace_alerts(waits.stage_waits(_read_events(spark, data_dir), as_of))


def open_case_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each open case's probability of advancing (within a day or ever) and of payout."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "case-outlook")
    return outlook.run_case_outlook(tables, out, as_of)["outlook"]


def stuck_cases(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_wait: timedelta = MAX_WAIT,
) -> DataFrame:
    """Return overdue open cases with their customer, product and amount."""
    events = stages.filter_events_as_of(_read_events(spark, data_dir), as_of)
    applications = ParquetTables(spark, data_dir)["credit_application"].select(
        F.col("application_id").alias("case_id"), "customer_id", "product", "amount"
    )
    stuck = stages.stuck_cases(stages.stage_times(events), events, as_of, max_wait)
    return stuck.join(applications, "case_id", "left")


def process_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of cases at each stage."""
    return stages.backlog_daily(_read_events(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of each direct stage transition."""
    return flow.stage_transitions(_read_events(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retry storms per case: three or more errors with gaps of at most five minutes."""
    return flow.error_bursts(_read_events(spark, data_dir))


def approx_log_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles for process events, by day and stage."""
    return log_health.log_delay(_read_events(spark, data_dir))


def approx_noisy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that account for approximately 2% or more of a day's log rows."""
    return log_health.noisy_cases(_read_events(spark, data_dir))
