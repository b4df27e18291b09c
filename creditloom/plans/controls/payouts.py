"""Drawdown checks for application mismatches, duplicate payouts and credit limit breaches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import APPROVED, is_approved, is_paid_out
from creditloom.functions.columns import all_present, differs, matching_condition_names
from creditloom.functions.dates import elapsed
from creditloom.functions.numbers import MONEY_TOTAL, money_sum, coalesce_money
from creditloom.operators.joins import lookup_join
from creditloom.operators.rows import union_by_name
from creditloom.operators.sequences import look_back, nearest, total
from creditloom.operators.skew import HotKeys, find_hot_keys

REQUEST_ORDER = ("requested_at", "drawdown_id")


def drawdown_integrity(drawdowns: DataFrame, credit: DataFrame) -> DataFrame:
    """Return one row per drawdown and `finding`: a missing application or a mismatch with it."""
    applications = credit.select(
        "application_id",
        F.struct("status", "biz_date", "customer_id", "product").alias("application"),
    )
    application = F.col("application")
    findings = matching_condition_names(
        {
            "NO_APPLICATION": application.isNull(),
            "NOT_APPROVED": application.isNotNull()
            & differs(application.status, F.lit(APPROVED)),
            "BEFORE_APPLICATION": F.col("draw_date") < application.biz_date,
            "OTHER_CUSTOMER": F.col("customer_id") != application.customer_id,
            "OTHER_PRODUCT": F.col("product") != application.product,
        }
    )
    return lookup_join(
        drawdowns, applications, ["application_id"], spread_by=["drawdown_id"]
    ).select(
        "drawdown_id",
        F.explode(findings).alias("finding"),
        "application_id",
        "draw_date",
        "status",
        "amount",
    )


def find_duplicate_payouts(
    drawdowns: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return payouts requested within `max_gap` of the last with the same credit line and amount."""
    keys = ["application_id", "amount"]
    payouts = drawdowns.filter(is_paid_out() & all_present(*keys)).select(
        *keys, *REQUEST_ORDER
    )
    previous = F.col("previous")
    return (
        look_back(
            payouts,
            keys,
            REQUEST_ORDER,
            {"previous": nearest(F.struct(*REQUEST_ORDER))},
        )
        .filter(F.col("requested_at") <= previous.requested_at + F.lit(max_gap))
        .select(
            "drawdown_id",
            previous.drawdown_id.alias("previous_id"),
            *keys,
            "requested_at",
            elapsed(previous.requested_at, "requested_at").alias("gap_seconds"),
        )
    )


def _first_breach_per_line(entries: DataFrame, hot: HotKeys) -> DataFrame:
    folds = {
        "approved_amount": nearest("approved_amount"),
        "drawn_before": total("amount"),
    }
    running_total = (coalesce_money("drawn_before") + F.col("amount")).cast(MONEY_TOTAL)
    exceeds_limit = running_total > F.col("approved_amount")
    breach = F.when(
        exceeds_limit, F.struct(*REQUEST_ORDER, running_total.alias("drawn"))
    )
    return (
        look_back(entries, ["application_id"], REQUEST_ORDER, folds, hot)
        .filter(all_present("approved_amount"))
        .groupBy("application_id")
        .agg(
            F.max("approved_amount").alias("approved_amount"),
            F.min(breach).alias("first"),
            money_sum("amount").alias("drawn_amount"),
        )
    )


def find_limit_breaches(credit: DataFrame, drawdowns: DataFrame) -> DataFrame:
    """Return credit lines whose running total of payouts ever exceeded the approved amount.

    Each row includes the first breaching drawdown and the final total. Settling a drawdown does
    not restore available credit.
    """
    limits = credit.filter(is_approved()).select(
        "application_id", F.col("amount").alias("approved_amount")
    )
    payouts = drawdowns.filter(
        is_paid_out() & all_present("application_id", "amount")
    ).select("application_id", *REQUEST_ORDER, "amount")
    hot = find_hot_keys(payouts, ["application_id"], REQUEST_ORDER)
    # A limit row has a null request time, so it sorts first and is forward-filled without a join.
    credit_lines = hot.apart(union_by_name([payouts, limits]), _first_breach_per_line)
    return credit_lines.filter(all_present("first")).select(
        "application_id",
        "approved_amount",
        F.col("first.drawdown_id").alias("first_breach_id"),
        F.col("first.requested_at").alias("breached_at"),
        F.col("first.drawn").alias("total_at_breach"),
        "drawn_amount",
    )
