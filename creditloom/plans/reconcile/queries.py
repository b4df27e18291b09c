"""Ledger reconciliation queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import rows
from creditloom.operators.codes import StatusMap
from creditloom.plans.ingest.queries import LEDGER_CUT_OFF
from creditloom.plans.reconcile import (
    breaks,
    bridge,
    certificate,
    ranges,
    repair,
    report,
)
from creditloom.plans.reconcile.report import CONTROL_GROUP, LEDGER_KEY
from creditloom.runtime import new_scratch_path
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.tables import ParquetTables


def _load_ledgers(spark: SparkSession, data_dir: str, *columns: str) -> list[DataFrame]:
    tables = ParquetTables(spark, data_dir)
    return [tables[name].select(*columns) for name in ("ledger_left", "ledger_right")]


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-way reconciliation and return item counts, row counts and amounts by outcome."""
    out = new_scratch_path(spark, "reconciliation")
    return report.run_reconciliation(ParquetTables(spark, data_dir), out)["outcomes"]


def reconciliation_workbooks(
    spark: SparkSession, data_dir: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Write one Excel workbook per day and return the summary and breaks read back from them."""
    out = new_scratch_path(spark, "reconciliation-workbooks")
    return report.run_reconciliation_workbooks(
        ParquetTables(spark, data_dir), out, days
    )


def repair_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair copies of both ledgers to match the applications and return the corrections."""
    out = new_scratch_path(spark, "ledger-repair")
    return repair.run_ledger_repair(ParquetTables(spark, data_dir), out).drop("new_row")


def certified_daily_report(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return daily approval metrics, certified where every source record matches both ledgers."""
    out = new_scratch_path(spark, "certified")
    return certificate.run_certified_report(ParquetTables(spark, data_dir), out, scope)


def map_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the right ledger's status and line codes to shared statuses, flagging unmapped codes."""
    tables = ParquetTables(spark, data_dir)
    column_mapping = {"status_code": "status", "line_code": "line_status"}
    return StatusMap(tables["status_map"]).translate(
        tables["ledger_right"], column_mapping
    )


def control_total_bridge(
    spark: SparkSession, data_dir: str, cut_off: datetime | None = None
) -> DataFrame:
    """Return an exact breakdown of each day's control total difference by cause."""
    out = new_scratch_path(spark, "total-bridge")
    return bridge.run_total_bridge(ParquetTables(spark, data_dir), out, cut_off)[
        "bridge"
    ]


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose counts differ between the ledgers, comparing full rows without a key."""
    return rows.diff_rows(*ranges.align_ledgers(ParquetTables(spark, data_dir)))


def checksum_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger checksums by id range, subdividing the ranges that do not match."""
    out = new_scratch_path(spark, "checksums")
    return ranges.run_checksum_reconciliation(ParquetTables(spark, data_dir), out)[
        "ranges"
    ]


def match_leftover_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair entries unmatched by id one-to-one on customer, product, date and amount."""
    return breaks.match_leftover_entries(*_load_ledgers(spark, data_dir, "*"))


def tolerant_matching(
    spark: SparkSession, data_dir: str, days: int = 1, amount: Decimal = breaks.CENT
) -> DataFrame:
    """Return entries unmatched by id, paired where possible within date and amount tolerances."""
    matched = breaks.match_within_tolerance(
        *_load_ledgers(spark, data_dir, "*"), days, amount
    )
    int_cols = ("entry_no", "partner_no", "pair_cost")
    return matched.withColumns({name: F.col(name).cast("int") for name in int_cols})


def open_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of records posted in one ledger but not yet in the other."""
    return breaks.open_items_daily(
        *_load_ledgers(spark, data_dir, *LEDGER_KEY, "posted_at")
    )
