"""Extraction and nightly pull queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.functions import dates, numbers
from creditloom.functions.text import clean_text
from creditloom.operators import filters
from creditloom.operators import rows as whole_rows
from creditloom.operators.codes import StatusMap
from creditloom.plans.ingest import audit, formats, landing, pulls, records
from creditloom.plans.ingest.balances import DayBalances
from creditloom.plans.ingest.change_feed import ChangeFeed
from creditloom.runtime import new_scratch_path
from creditloom.scope import FULL_SCOPE, Scope, Span
from creditloom.sources.tables import ParquetTables

LEDGER_CUT_OFF = datetime(2024, 5, 1)

# Boundaries between three runs: the initial load, one nightly increment and late-arriving pulls.
RUN_BOUNDS = (datetime(2024, 4, 30), datetime(2024, 5, 1))

# The legacy Oracle payout report, with (+) rewritten as an ANSI outer join. Uses LIKE because some
# databases ignore trailing spaces when comparing with =.
PAYOUT_REPORT = """
    SELECT d.drawdown_id, d.application_id, d.customer_id, d.product, d.requested_at, d.amount,
           a.channel, a.status AS application_status
    FROM drawdown d
    LEFT OUTER JOIN credit_application a ON a.application_id = d.application_id
    WHERE d.status LIKE 'SUCCESS'"""
PAYOUT_REPORT_COLUMNS = """
    drawdown_id bigint, application_id bigint, customer_id bigint, product string,
    requested_at timestamp_ntz, amount decimal(18,2), channel string, application_status string"""
PAYOUT_REPORT_SPLITS = ()


def extract_daily(
    spark: SparkSession,
    data_dir: str,
    end_date: date = date(2024, 2, 29),
    days: int = 29,
    products: tuple[str, ...] = ("A",),
) -> DataFrame:
    """Return applications for `products` over the `days` business dates ending on `end_date`."""
    applications = ParquetTables(spark, data_dir)["credit_application"]
    return filters.extract_daily(
        applications, "applied_at", end_date, days, products
    ).select(
        "application_id",
        "customer_id",
        "product",
        "applied_at",
        "status",
        "amount",
        "annual_rate",
        "channel",
    )


def filter_products(
    spark: SparkSession, data_dir: str, products: tuple[str, ...] = ("B",)
) -> DataFrame:
    """Return all drawdowns for `products`, for use in product-specific reports."""
    return filters.filter_products(ParquetTables(spark, data_dir)["drawdown"], products)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw application row and cast its columns to their target types."""
    cleaned = records.clean_applications(
        ParquetTables(spark, data_dir)["raw_application"]
    )
    return cleaned.drop("raw", "source_db", "extracted_at")


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw draw date string with its parsed date and row count."""
    raw = ParquetTables(spark, data_dir)["raw_drawdown"]
    value_counts = raw.groupBy(F.col("draw_date").alias("raw_text")).agg(
        F.count("*").alias("pulled")
    )
    return value_counts.withColumn(
        "draw_date", dates.parse_date(clean_text("raw_text"))
    )


def to_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw drawdown amount string with its decimal value and row count."""
    raw = ParquetTables(spark, data_dir)["raw_drawdown"]
    value_counts = raw.groupBy(F.col("amount").alias("raw_text")).agg(
        F.count("*").alias("pulled")
    )
    return value_counts.withColumn("amount", numbers.to_money("raw_text"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each drawdown, with its raw values unparsed."""
    return records.get_latest_versions(
        ParquetTables(spark, data_dir)["raw_drawdown"], "drawdown_id"
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw applications, quarantine invalid rows and return each row's failed rules."""
    out = new_scratch_path(spark, "validated")
    validated = pulls.run_validation(ParquetTables(spark, data_dir), out)
    return validated.select(
        "load_id", "application_id", "row_version", "failed_rules", "is_valid"
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows checked, rows failed and the failure rate per pull, source database and rule."""
    raw = ParquetTables(spark, data_dir)["raw_application"]
    return audit.summarize_pull_quality(raw, records.application_rules())


def landing_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rule failures and control totals for both raw feeds, collected during the write."""
    out = new_scratch_path(spark, "landing")
    return landing.run_counted_landing(ParquetTables(spark, data_dir), out)


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, new, updated, re-extracted and out-of-order rows per pull."""
    return audit.extract_audit(ParquetTables(spark, data_dir)["raw_application"])


def detect_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile code, number and date formats per pull, counting values in previously unseen ones."""
    return formats.format_drift(ParquetTables(spark, data_dir))


def daily_credit_pull(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Run the nightly credit pull and read back the valid applications."""
    out = new_scratch_path(spark, "credit-pull")
    store = pulls.run_credit_pull(ParquetTables(spark, data_dir), out, scope)
    return store.applications.read(scope).select(
        "application_id",
        "row_version",
        "customer_id",
        "product",
        "biz_date",
        "status",
        "amount",
        "annual_rate",
        "source_db",
    )


def daily_drawdown_pull(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Run the drawdown pull and return each outcome: stored, voided or the quarantine reason."""
    out = new_scratch_path(spark, "drawdown-pull")
    store = pulls.run_drawdown_pull(ParquetTables(spark, data_dir), out, scope)
    return store.all_drawdowns(scope).select(
        "drawdown_id",
        "row_version",
        "application_id",
        "product",
        "draw_date",
        "status",
        "amount",
        "outcome",
    )


def nightly_change_feed(
    spark: SparkSession, data_dir: str, bounds: Sequence[datetime] = RUN_BOUNDS
) -> DataFrame:
    """Apply the pulls incrementally and return each run's changes to the stored records."""
    tables = ParquetTables(spark, data_dir)
    change_feed = ChangeFeed(spark, new_scratch_path(spark, "change-feed"))
    for start, end in pairwise([None, *bounds, None]):
        change_feed.apply(tables, Span(start, end))
    return change_feed.changes()


def stored_day_balances(
    spark: SparkSession, data_dir: str, bounds: Sequence[datetime] = RUN_BOUNDS
) -> DataFrame:
    """Reconcile opening to closing row counts and amounts for each run and date."""
    tables = ParquetTables(spark, data_dir)
    balances = DayBalances(spark, new_scratch_path(spark, "day-balances"))
    for start, end in pairwise([None, *bounds, None]):
        balances.apply(tables, Span(start, end))
    return balances.sheets()
