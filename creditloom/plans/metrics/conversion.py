"""Conversion funnel metrics from application to approval to payout.

For all totals, payouts are aggregated per application before being joined to applications. This
avoids counting an approved amount once per drawdown and prevents join skew from pooled credit lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved, is_paid_out
from creditloom.functions.columns import ColumnOrName, first_matching_name
from creditloom.functions.numbers import money_sum, coalesce_money, ratio
from creditloom.operators.joins import outer_join
from creditloom.plans.metrics.summaries import approval_measures, approval_rate

VINTAGE_HORIZONS = (0, 1, 7, 14, 30, 60)


def join_payouts(
    applications: DataFrame, drawdowns: DataFrame, how: str = "full"
) -> DataFrame:
    """Join applications to their payouts, keeping unmatched rows according to `how`.

    Unsuccessful drawdowns never match. `pairing` indicates which sides of the join are present.
    """
    columns = ("application_id", "status", "amount")
    left = applications.select(*columns)
    right = drawdowns.select("drawdown_id", *columns)
    joined = outer_join(left, right, ["application_id"], how, match=is_paid_out())
    application = F.col("left")
    drawdown = F.col("right")
    unmatched_cases = {
        "APPLICATION_ONLY": drawdown.isNull(),
        "DRAWDOWN_ONLY": application.isNull(),
    }
    return joined.select(
        application.application_id.alias("application_id"),
        drawdown.drawdown_id.alias("drawdown_id"),
        application.status.alias("application_status"),
        application.amount.alias("application_amount"),
        drawdown.status.alias("draw_status"),
        drawdown.amount.alias("draw_amount"),
        first_matching_name(unmatched_cases, "BOTH").alias("pairing"),
    )


def link_drawdowns(applications: DataFrame, drawdowns: DataFrame) -> DataFrame:
    """Add each application's payout aggregates: `draws`, `drawn_amount` and `first_draw_date`."""
    payouts = (
        drawdowns.filter(is_paid_out())
        .groupBy("application_id")
        .agg(
            F.count("*").alias("draws"),
            F.sum("amount").alias("drawn_amount"),
            F.min("draw_date").alias("first_draw_date"),
        )
    )
    return applications.join(payouts, "application_id", "left").withColumns(
        {
            "draws": F.coalesce("draws", F.lit(0)),
            "drawn_amount": coalesce_money("drawn_amount"),
        }
    )


def link_early_drawdowns(
    applications: DataFrame, drawdowns: DataFrame, within_days: int
) -> DataFrame:
    """Add `draws` and `drawn_amount` for payouts dated at most `within_days` after `biz_date`."""
    daily_payouts = (
        drawdowns.filter(is_paid_out())
        .groupBy("application_id", "draw_date")
        .agg(F.count("*").alias("draws"), F.sum("amount").alias("drawn_amount"))
    )
    is_early = F.date_diff("draw_date", "biz_date") <= within_days
    return (
        applications.join(daily_payouts, "application_id", "left")
        .groupBy(*applications.columns)
        .agg(
            F.sum(F.when(is_early, F.col("draws")).otherwise(0)).alias("draws"),
            money_sum("drawn_amount", is_early).alias("drawn_amount"),
        )
    )


def days_to_first_draw() -> Column:
    """Return the days from application to first payout for a `link_drawdowns` row.

    The result is negative if the payout predates the application, and null if there is no payout.
    """
    return F.date_diff("first_draw_date", "biz_date")


def conversion_measures() -> list[Column]:
    """Return aggregates for linked applications: `approval_measures`, `drawn` and `drawn_amount`.

    Payouts on unapproved applications are excluded here and covered by the control checks.
    """
    return [
        *approval_measures(),
        F.count_if(is_approved() & (F.col("draws") > 0)).alias("drawn"),
        money_sum("drawn_amount", is_approved()).alias("drawn_amount"),
    ]


def with_conversion_rates(totals: DataFrame) -> DataFrame:
    """Add the four conversion rates to `conversion_measures` totals. Utilisation can exceed 1."""
    return totals.select(
        "*",
        approval_rate(),
        ratio("draw_rate", "drawn", "approved"),
        ratio("overall_rate", "drawn", "applications"),
        ratio("utilisation", "drawn_amount", "approved_amount"),
    )


def conversion_rates(
    linked: DataFrame,
    group_cols: Sequence[ColumnOrName],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute conversion rates per group, with their numerators, denominators and `extra_aggs`."""
    return with_conversion_rates(
        linked.groupBy(*group_cols).agg(*extra_aggs, *conversion_measures())
    )


def conversion_vintage(
    applications: DataFrame,
    drawdowns: DataFrame,
    horizons: Sequence[int] = VINTAGE_HORIZONS,
) -> DataFrame:
    """Compute the share of each week's approvals drawn within each horizon, given in days.

    Each horizon includes only approvals that are at least that old, to avoid understating recent
    weeks. Age is measured as of the latest application date.
    """
    report_date = applications.agg(F.max("biz_date")).scalar()
    cohorts = (
        link_drawdowns(applications.filter(is_approved()), drawdowns)
        .groupBy("biz_date", "product", days_to_first_draw().alias("days_to_draw"))
        .agg(F.count("*").alias("approvals"))
        .withColumn("age", F.date_diff(report_date, "biz_date"))
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
    )
    is_matured = F.col("age") >= F.col("horizon_days")
    is_drawn = is_matured & (F.col("days_to_draw") <= F.col("horizon_days"))
    return (
        cohorts.groupBy(
            F.trunc("biz_date", "week").alias("week_start"), "product", "horizon_days"
        )
        .agg(
            F.sum(F.when(is_matured, F.col("approvals")).otherwise(0)).alias("matured"),
            F.sum(F.when(is_drawn, F.col("approvals")).otherwise(0)).alias("drawn"),
        )
        .select("*", ratio("draw_rate", "drawn", "matured"))
    )
