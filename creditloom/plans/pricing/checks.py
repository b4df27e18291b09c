"""Price compliance checks against the last approved rate and the risk tier's rate range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import UNTIERED, is_paid_out
from creditloom.functions.columns import first_matching_name
from creditloom.functions.numbers import change_in_bp, money_sum
from creditloom.operators.sequences import as_of_join
from creditloom.plans.pricing.changes import PRICE_KEY, priced_approvals


def draw_price_check(drawdowns: DataFrame, applications: DataFrame) -> DataFrame:
    """Compare each payout's rate with the last approved rate for its customer and product."""
    payouts = drawdowns.filter(is_paid_out()).select(
        *PRICE_KEY,
        "drawdown_id",
        "requested_at",
        F.col("annual_rate").alias("charged_rate"),
    )
    request_order = ("requested_at", "drawdown_id")
    price_order = ("applied_at", "application_id")
    prices = priced_approvals(applications).select(
        *PRICE_KEY, *price_order, "annual_rate"
    )
    priced_payouts = as_of_join(payouts, prices, PRICE_KEY, request_order, price_order)
    gap = change_in_bp("charged_rate", "in_force.annual_rate")
    verdict = first_matching_name(
        {"ABOVE": gap > 0, "BELOW": gap < 0, "EQUAL": gap == 0}, "UNKNOWN"
    )
    return priced_payouts.select(
        "drawdown_id",
        F.col("in_force.application_id").alias("pricing_id"),
        F.col("in_force.annual_rate").alias("rate_in_force"),
        "charged_rate",
        gap.alias("gap_bp"),
        verdict.alias("verdict"),
    )


def tier_price_compliance(
    approvals: DataFrame, bands: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count unpriced, below-range, in-range and above-range approvals per group and `risk_tier`."""
    rate = F.col("annual_rate")
    range_status = first_matching_name(
        {
            "unpriced": rate.isNull(),
            "below_range": rate < F.col("min_rate"),
            "above_range": rate > F.col("max_rate"),
        },
        "in_range",
    )

    def count_approvals(status: str) -> Column:
        return F.sum(
            F.when(range_status == status, F.col("approvals")).otherwise(0)
        ).alias(status)

    price_points = (
        approvals.filter(F.col("risk_tier") != UNTIERED)
        .groupBy(*by, "risk_tier", "annual_rate")
        .agg(F.count("*").alias("approvals"), F.sum("amount").alias("amount"))
    )
    return (
        price_points.join(bands, "risk_tier")
        .groupBy(*by, "risk_tier")
        .agg(
            F.sum("approvals").alias("approvals"),
            *map(
                count_approvals, ("unpriced", "below_range", "in_range", "above_range")
            ),
            money_sum("amount", range_status == "above_range").alias("above_amount"),
        )
    )
