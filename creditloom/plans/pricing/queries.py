"""Price monitoring queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import is_approved
from creditloom.functions.dates import month_of
from creditloom.plans.pricing import changes, checks, effect, monitor, waves
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.runtime import new_scratch_path
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.tables import ParquetTables


def price_raise_monitor(
    spark: SparkSession, data_dir: str, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the daily count and mean size of increases over each customer's previous rate."""
    out = new_scratch_path(spark, "price-monitor")
    return monitor.run_price_raise_monitor(ParquetTables(spark, data_dir), out, scope)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each priced approval by its rate change from the customer's previous approval."""
    return changes.price_changes(
        ParquetTables(spark, data_dir)["credit_application"]
    ).select(
        "application_id",
        "customer_id",
        "product",
        "biz_date",
        "annual_rate",
        "previous_rate",
        "change_bp",
        "price_label",
    )


def price_raise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when the share of price increases is significantly above or below the baseline."""
    applications = ParquetTables(spark, data_dir)["credit_application"]
    return monitor.raise_alerts(changes.price_changes(applications))


def repricing_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and size of each sustained shift in price increases, by product and risk tier."""
    return waves.repricing_waves(
        waves.tiered_comparisons(ParquetTables(spark, data_dir))
    )


def repricing_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's repricing wave alarm and start date, using only data up to that day."""
    return waves.repricing_watch(
        waves.tiered_comparisons(ParquetTables(spark, data_dir))
    )


def price_raise_draw_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute draw rates by product, risk tier and price label."""
    tables = ParquetTables(spark, data_dir)
    applications = tables["credit_application"]
    tiered = with_risk_tier(
        changes.price_changes(applications), tables, "application_id", applications
    )
    return monitor.draw_rates_by_label(
        tiered, tables["drawdown"], ["product", "risk_tier"]
    )


def price_raise_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the customer's borrowing in the 30 days before and after each price increase."""
    tables = ParquetTables(spark, data_dir)
    labelled = changes.price_changes(tables["credit_application"])
    return monitor.borrowing_around_raises(labelled, tables["drawdown"])


def price_raise_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of a price increase on the draw rate, using unchanged prices as controls."""
    return effect.price_raise_effect(ParquetTables(spark, data_dir))


def draw_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payout's rate with the rate in force to verify that increases were applied."""
    tables = ParquetTables(spark, data_dir)
    return checks.draw_price_check(tables["drawdown"], tables["credit_application"])


def tier_price_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approvals priced below, within and above their tier's range, by month and product."""
    tables = ParquetTables(spark, data_dir)
    approvals = tables["credit_application"].filter(is_approved())
    tiered = with_risk_tier(approvals, tables, "application_id")
    monthly = tiered.withColumn("month_start", month_of("biz_date"))
    return checks.tier_price_compliance(
        monthly, tables["tier_band"], ["month_start", "product"]
    )
