"""Queries that publish and format reports from a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.domain import is_approved
from creditloom.functions import dates
from creditloom.functions.numbers import mark_ratio, ratio
from creditloom.plans.metrics.summaries import approval_measures
from creditloom.plans.reports import exports
from creditloom.plans.reports.incremental import IncrementalReport
from creditloom.plans.reports.nightly import NightlyRun
from creditloom.runtime import new_scratch_path
from creditloom.scope import FULL_SCOPE, Scope, Span
from creditloom.sources.bundle import export_daily_workbooks
from creditloom.sources.tables import ParquetTables

DETAIL_COLUMNS = (
    "application_id",
    "status",
    "amount",
    "annual_rate",
    "channel",
    "reject_reason",
    "remark",
)

# Maps each formatted column of the application list to its source column and format mask.
DATE_TEXTS = {
    "applied_text": ("applied_at", "YYYY-MM-DD HH24:MI:SS"),
    "updated_text": ("updated_at", "DD/MM/YYYY HH24:MI"),
    "day_text": ("biz_date", "YYYYMMDD"),
    "month_text": ("biz_date", "YYYY-MM"),
}


def nightly_run(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Run the nightly job, stopping halfway and resuming, and return its conversion sheet."""
    tables = ParquetTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "nightly")
    run = NightlyRun(spark, tables, output_dir, "first-night", scope)
    run.execute(stop_after="store_drawdowns")
    run.execute()
    return run.conversion().drop("overall_rate", "utilisation")


def incremental_nightly_report(
    spark: SparkSession,
    data_dir: str,
    initial_load_end: datetime = datetime(2024, 5, 1),
) -> DataFrame:
    """Return the nightly conversion sheet after an initial load and one incremental run.

    The incremental run republishes only the affected dates.
    """
    report = IncrementalReport(spark, new_scratch_path(spark, "incremental-report"))
    for span in (Span(end=initial_load_end), Span(start=initial_load_end)):
        report.run(ParquetTables(spark, data_dir), span)
    return report.conversion().drop("overall_rate", "utilisation")


def write_report_bundle(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Publish daily approvals, rejections and payouts, and return the manifest."""
    output_dir = new_scratch_path(spark, "detail-report")
    return exports.run_detail_report(ParquetTables(spark, data_dir), output_dir, scope)


def export_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one Excel workbook per product and month, and return the rows read back from them."""
    output_dir = new_scratch_path(spark, "workbooks")
    return exports.run_monthly_workbooks(ParquetTables(spark, data_dir), output_dir)


def format_date(
    spark: SparkSession,
    data_dir: str,
    formats: Mapping[str, tuple[str, str]] = DATE_TEXTS,
) -> DataFrame:
    """Format each application's dates and timestamps using the database reports' format masks."""
    return ParquetTables(spark, data_dir)["credit_application"].select(
        "application_id",
        *[
            dates.format_date(column, mask).alias(name)
            for name, (column, mask) in formats.items()
        ],
    )
