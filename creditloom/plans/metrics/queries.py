"""Core metric queries over a directory of Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.domain import is_paid_out
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import ratio
from creditloom.operators import calendar
from creditloom.plans.metrics import book, cohorts, conversion, summaries, trends
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import ParquetTables

DAY_AND_PRODUCT = ("biz_date", "product")


def credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applications, applicants, status counts and approved amount by day and product."""
    credit_df = ParquetTables(spark, data_dir)["credit_application"]
    return summaries.credit_summary(credit_df, DAY_AND_PRODUCT)


def drawdown_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, borrowers, status counts and payout amount by day and product."""
    drawdowns_df = ParquetTables(spark, data_dir)["drawdown"]
    return summaries.drawdown_summary(drawdowns_df, ["draw_date", "product"])


def reject_reason_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rejection reasons per day and product."""
    credit_df = ParquetTables(spark, data_dir)["credit_application"]
    return summaries.reject_reason_ranking(credit_df, DAY_AND_PRODUCT)


def outer_join(spark: SparkSession, data_dir: str, how: str = "full") -> DataFrame:
    """Join applications to their payouts, keeping unmatched rows from both sides by default."""
    tables = ParquetTables(spark, data_dir)
    return conversion.join_payouts(
        tables["credit_application"], tables["drawdown"], how
    )


def link_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's payout count, drawn amount, first payout date and utilisation."""
    tables = ParquetTables(spark, data_dir)
    credit_df = tables["credit_application"].select(
        "application_id", "status", "amount"
    )
    linked_df = conversion.link_drawdowns(credit_df, tables["drawdown"])
    return linked_df.select("*", ratio("utilisation", "drawn_amount", "amount"))


def conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime approval rate, draw rate and utilisation by application date and product."""
    tables = ParquetTables(spark, data_dir)
    linked_df = conversion.link_drawdowns(
        tables["credit_application"], tables["drawdown"]
    )
    return conversion.conversion_rates(linked_df, DAY_AND_PRODUCT)


def conversion_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the draw rate of each week's approvals at horizons from 0 to 60 days."""
    tables = ParquetTables(spark, data_dir)
    return conversion.conversion_vintage(
        tables["credit_application"], tables["drawdown"]
    )


def asset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payouts, unsettled balance and weighted rate by month, product and risk tier."""
    tables = ParquetTables(spark, data_dir)
    payouts_df = with_risk_tier(
        tables["drawdown"].filter(is_paid_out()), tables, "drawdown_id"
    )
    month_start = month_of("draw_date").alias("month_start")
    return book.asset_summary(payouts_df, [month_start, "product", "risk_tier"])


def outstanding_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily payout amount, settled amount and outstanding balance per product."""
    return book.outstanding_balance_daily(ParquetTables(spark, data_dir)["drawdown"])


def repayment_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- to 90-day repayment rates by payout month. Rollovers do not count as repaid."""
    return book.repayment_vintage(ParquetTables(spark, data_dir)["drawdown"])


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily approved amount per product and channel.

    Includes the day-over-day change and the month-to-date total.
    """
    series_keys = ["product", "channel"]
    daily_df = (
        ParquetTables(spark, data_dir)["credit_application"]
        .groupBy("biz_date", *series_keys)
        .agg(*summaries.approval_measures())
        .drop("applications", "approved")
    )
    return calendar.add_daily_change(
        daily_df, series_keys, "biz_date", "approved_amount"
    )


def approval_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose approval rate deviates significantly from the preceding four weeks."""
    return trends.approval_rate_alerts(
        ParquetTables(spark, data_dir)["credit_application"]
    )


def approval_rate_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in approval rate into channel mix and rate effects."""
    return trends.approval_rate_bridge(
        ParquetTables(spark, data_dir)["credit_application"]
    )


def approx_active_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicants over the trailing 7 and 30 days from stored daily sketches."""
    output_dir = new_scratch_path(spark, "sketches")
    sketch_table = trends.run_applicant_sketches(
        ParquetTables(spark, data_dir), output_dir
    )
    return trends.active_applicants(sketch_table.read())


def repeat_borrowing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat, cross-product and renewal-only borrowers by month of first payout."""
    return cohorts.repeat_borrowing_cohorts(ParquetTables(spark, data_dir)["drawdown"])
