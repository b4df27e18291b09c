"""Queries that build each streaming table by replaying the input tables with one restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import ParquetTables
from creditloom.streaming.ledgers import StreamingReconciliation
from creditloom.streaming.process import CaseProgress, StageCounts
from creditloom.streaming.records import LatestVersions, PayoutTotals, PriceRaises
from creditloom.streaming.replay import replay


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count process events per hour and stage, handling duplicate and late events."""
    target = StageCounts(spark, new_scratch_path(spark, "stage-counts"))
    return replay(target, ParquetTables(spark, data_dir))


def stream_case_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current stage of each case, flagging unfinished cases that have stalled."""
    target = CaseProgress(spark, new_scratch_path(spark, "case-progress"))
    return replay(target, ParquetTables(spark, data_dir))


def stream_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each application, regardless of arrival order."""
    target = LatestVersions(spark, new_scratch_path(spark, "latest-versions"))
    return replay(target, ParquetTables(spark, data_dir)).select(
        "application_id",
        "row_version",
        "load_id",
        "customer_id",
        "product",
        "status",
        "amount",
        "biz_date",
        "extracted_at",
    )


def stream_payout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate payouts by day, product and risk tier as drawdowns are booked."""
    tables = ParquetTables(spark, data_dir)
    target = PayoutTotals(spark, new_scratch_path(spark, "payout-totals"), tables)
    return replay(target, tables)


def stream_price_raises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose latest approved price is higher than their previous one."""
    target = PriceRaises(spark, new_scratch_path(spark, "price-raises"))
    return replay(target, ParquetTables(spark, data_dir))


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ledger entry to counterparts posted within a day and compare their amounts."""
    target = StreamingReconciliation(
        spark, new_scratch_path(spark, "live-reconciliation")
    )
    return replay(target, ParquetTables(spark, data_dir))
