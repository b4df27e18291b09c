"""Maintenance queries over a directory of input tables, each run from scratch to test recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans.upkeep import backfill, history, merges, restatement
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import ParquetTables


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the application table after merging all extracts and replaying one batch."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "upsert")
    batches = merges.split_into_batches(tables["raw_application"], count=3)
    applications = merges.run_application_upsert(tables, out, [*batches, batches[0]])
    applications.table.compact()
    return applications.read().select(
        "application_id",
        "row_version",
        "customer_id",
        "product",
        "biz_date",
        "status",
        "amount",
        "action",
    )


def merge_drawdown_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drawdown table after merging inserts, corrections and voids across a restart."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "merge")
    batches = merges.split_into_batches(tables["raw_drawdown"], count=3)
    merges.run_drawdown_merge(tables, out, batches[:1])
    drawdowns = merges.run_drawdown_merge(tables, out, batches)
    drawdowns.table.compact()
    return drawdowns.read().select(
        "drawdown_id",
        "row_version",
        "application_id",
        "draw_date",
        "status",
        "amount",
        "from_pull",
    )


def application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status periods after an initial load and an incremental merge."""
    batches = merges.split_into_batches(
        ParquetTables(spark, data_dir)["raw_application"], count=2
    )
    return history.run_history_merge(
        spark, new_scratch_path(spark, "history"), batches
    ).read()


def status_snapshot_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per status as of the end of each extraction date."""
    return history.build_daily_status_snapshot(
        ParquetTables(spark, data_dir)["raw_application"]
    )


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit and payout metrics from a backfill stopped mid-month and then resumed."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "backfill")
    date_range = backfill.get_history_date_range(tables)
    if date_range:
        months = list(backfill.split_by_month(*date_range))
        start, end = months[len(months) // 2]
        backfill.run_backfill(
            tables, out, date_range, stop_after=start + (end - start) // 2
        )
    return backfill.run_backfill(tables, out, date_range).read()


def restate_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily payouts, restate the dates with late bookings and return the corrections."""
    tables = ParquetTables(spark, data_dir)
    out = new_scratch_path(spark, "restatement")
    restatement.run_first_publication(tables, out)
    return restatement.run_restatement(tables, out)
