"""Loan book metrics: payouts and outstanding balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out, is_unsettled
from creditloom.functions.columns import ColumnOrName, holds
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import MONEY_TOTAL, money_sum, ratio
from creditloom.operators.calendar import calendar_days_subquery, roll_forward
from creditloom.plans.networks.links import renewal_links
from creditloom.runtime import materialize

REPAYMENT_HORIZONS = (7, 30, 60, 90)


def payout_measures() -> list[Column]:
    """Return the payout aggregates `draws`, `paid_amount` and `unsettled_amount`."""
    return [
        F.count("*").alias("draws"),
        money_sum("amount").alias("paid_amount"),
        money_sum("amount", is_unsettled()).alias("unsettled_amount"),
    ]


def weighted_rate() -> Column:
    """Return the amount-weighted mean annual rate, ignoring rows with a null amount or rate."""
    amount = F.col("amount")
    rate = F.col("annual_rate")
    return ratio(
        "weighted_rate", F.sum(amount * rate), money_sum(amount, rate.isNotNull())
    )


def asset_summary(
    drawdowns: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate payouts, their unsettled balance and their amount-weighted rate per group."""
    return (
        drawdowns.filter(is_paid_out())
        .groupBy(*group_cols)
        .agg(*payout_measures(), weighted_rate())
    )


def loans(drawdowns: DataFrame) -> DataFrame:
    """Return payouts with a non-null amount, adding the effective settlement date as `left_on`.

    For settled loans, a settlement date that is null or precedes the draw defaults to the draw date.
    """
    settlement_date = F.when(F.col("settled"), F.greatest("settled_on", "draw_date"))
    return drawdowns.filter(is_paid_out() & F.col("amount").isNotNull()).withColumn(
        "left_on", settlement_date
    )


def outstanding_balance_daily(
    drawdowns: DataFrame, report_dates: Column | None = None
) -> DataFrame:
    """Return the amounts paid out and settled and the closing balance per product and day.

    `report_dates` is an array of dates, by default every day from the first payout to the last.
    Drawdowns are scanned once and pre-aggregated by product, draw date and settlement date.
    """
    totals = (money_sum("amount").alias("amount"), F.count("*").alias("draws"))
    loan_book = materialize(
        loans(drawdowns).groupBy("product", "draw_date", "left_on").agg(*totals), "book"
    )
    amount, zero = F.col("amount"), F.lit(0)

    def build_movement(
        date_col: str, paid: Column, settled: Column, sign: int
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("report_date"),
            paid.alias("paid_amount"),
            settled.alias("settled_amount"),
            (sign * F.col("draws")).alias("net_draws"),
        )

    movements = F.array(
        build_movement("draw_date", amount, zero, 1),
        build_movement("left_on", zero, amount, -1),
    )
    balances = roll_forward(
        loan_book.select("product", F.inline(movements)),
        loan_book.select("product").distinct(),
        (
            calendar_days_subquery(loan_book, "draw_date")
            if report_dates is None
            else report_dates
        ),
        {
            "open_draws": F.col("net_draws"),
            "balance": F.col("paid_amount") - F.col("settled_amount"),
        },
    )
    money_cols = ("paid_amount", "settled_amount", "balance")
    return balances.withColumns(
        {c: F.col(c).cast(MONEY_TOTAL) for c in money_cols}
    ).drop("net_draws")


def repayment_vintage(
    drawdowns: DataFrame, horizons: Sequence[int] = REPAYMENT_HORIZONS
) -> DataFrame:
    """Compute how much of each month's payouts was repaid within each horizon, given in days.

    A refinanced loan is marked as settled without a cash repayment, so it counts as rolled over
    instead. Each horizon includes only loans that are at least that old as of the latest payout
    date.
    """
    loan_book = loans(drawdowns)
    refinanced = renewal_links(drawdowns).select(
        F.col("parent").alias("drawdown_id"), F.lit(True).alias("renewed")
    )
    cohorts = (
        loan_book.join(refinanced.distinct(), "drawdown_id", "left")
        .groupBy("draw_date", "product", "left_on", "renewed")
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "age", F.date_diff(loan_book.agg(F.max("draw_date")).scalar(), "draw_date")
        )
        .withColumn("horizon_days", F.explode(F.lit(list(horizons))))
    )
    is_matured = F.col("age") >= F.col("horizon_days")
    is_settled = is_matured & (
        F.date_diff("left_on", "draw_date") <= F.col("horizon_days")
    )
    return (
        cohorts.groupBy(
            month_of("draw_date").alias("month_start"), "product", "horizon_days"
        )
        .agg(
            money_sum("amount", is_matured).alias("matured_amount"),
            money_sum("amount", is_settled & ~holds("renewed")).alias("repaid_amount"),
            money_sum("amount", is_settled & holds("renewed")).alias(
                "rolled_over_amount"
            ),
        )
        .select("*", ratio("repayment_rate", "repaid_amount", "matured_amount"))
    )
