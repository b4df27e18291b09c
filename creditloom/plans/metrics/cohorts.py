"""Monthly cohort analysis of repeat borrowing after a customer's first payout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out
from creditloom.functions.columns import ColumnOrName, all_present, differs
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import money_sum, coalesce_money, ratio
from creditloom.operators.rows import union_by_name
from creditloom.runtime import materialize

COHORT_KEYS = ["cohort_month", "first_product"]

_BORROWER_COUNT_COLUMNS = (
    "repeat_borrowers",
    "other_product_borrowers",
    "renewal_only_borrowers",
)


def _calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def borrower_months(drawdowns: DataFrame) -> DataFrame:
    """Return the cohort and repeat borrowing metrics per customer and `month` with payouts.

    Every payout after a customer's first is a repeat. `repeats` counts them, `new_money` counts
    those that are not renewals, `repeat_amount` sums all repeats, and `has_other_product` flags any
    product other than the first. Payouts are pre-aggregated by month before the customer window,
    so partition size is bounded by the number of months, even for a hot key like a pooled account.
    """
    is_new_money = F.col("renews_id").isNull().alias("is_new_money")
    payout = F.struct(
        "draw_date", "requested_at", "drawdown_id", "product", "amount", is_new_money
    )
    monthly_totals = (
        drawdowns.filter(is_paid_out() & all_present("customer_id"))
        .groupBy("customer_id", month_of("draw_date").alias("month"))
        .agg(
            F.min(payout).alias("first"),
            F.count("*").alias("payouts"),
            F.count_if(is_new_money).alias("new_money"),
            money_sum("amount").alias("amount"),
            F.array(F.min("product"), F.max("product")).alias("products"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("customer_id")))
    )
    first_payout = F.col("first")
    cohort_month = month_of("first.draw_date")
    is_cohort_month = F.col("month") == cohort_month
    return monthly_totals.select(
        "customer_id",
        cohort_month.alias("cohort_month"),
        first_payout.product.alias("first_product"),
        "month",
        (F.col("payouts") - is_cohort_month.cast("int")).alias("repeats"),
        (
            F.col("new_money")
            - (is_cohort_month & first_payout.is_new_money).cast("int")
        ).alias("new_money"),
        (
            F.col("amount")
            - coalesce_money(F.when(is_cohort_month, first_payout.amount))
        ).alias("repeat_amount"),
        F.exists(
            "products", lambda product: differs(product, first_payout.product)
        ).alias("has_other_product"),
    )


def repeat_borrowing_cohorts(drawdowns: DataFrame) -> DataFrame:
    """Aggregate repeat borrowing per cohort and month offset, through the latest payout month.

    A cohort groups customers by the month and product of their first payout. Months with no
    activity are included. `returned_so_far` is the cumulative count of distinct repeat borrowers.
    """
    has_repeats = F.col("repeats") > 0
    month = F.col("month")
    first_repeat_month = F.min(F.when(has_repeats, month)).over(
        Window.partitionBy("customer_id")
    )
    active_months = (
        borrower_months(drawdowns)
        .withColumn("first_return", first_repeat_month)
        .groupBy(
            *COHORT_KEYS,
            "month",
            _calendar_months_between("cohort_month", month).alias("months_since"),
        )
        .agg(
            F.count_if(month == F.col("cohort_month")).alias("joined"),
            F.count_if(month == F.col("first_return")).alias("returned"),
            F.count_if(has_repeats).alias("repeat_borrowers"),
            F.count_if("has_other_product").alias("other_product_borrowers"),
            F.count_if(has_repeats & (F.col("new_money") == 0)).alias(
                "renewal_only_borrowers"
            ),
            money_sum("repeat_amount").alias("repeat_amount"),
        )
    )
    active_months = materialize(active_months, "cohort-months")
    month_offsets = F.sequence(
        F.lit(0), _calendar_months_between("cohort_month", "last_month")
    )
    month_spine = (
        active_months.filter(F.col("months_since") == 0)
        .withColumn("last_month", active_months.agg(F.max("month")).scalar())
        .select(*COHORT_KEYS, F.explode(month_offsets).alias("months_since"))
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("joined", "returned", *_BORROWER_COUNT_COLUMNS)
    ]
    cumulative_window = Window.partitionBy(*COHORT_KEYS).orderBy("months_since")
    return (
        union_by_name([active_months, month_spine])
        .groupBy(*COHORT_KEYS, "months_since")
        .agg(*counts, money_sum("repeat_amount").alias("repeat_amount"))
        .fillna(0, _BORROWER_COUNT_COLUMNS)
        .withColumn("customers", F.sum("joined").over(cumulative_window))
        .select(
            *(
                *COHORT_KEYS,
                "months_since",
                "customers",
                *_BORROWER_COUNT_COLUMNS,
                "repeat_amount",
            ),
            ratio("repeat_rate", "repeat_borrowers", "customers"),
            F.sum("returned").over(cumulative_window).alias("returned_so_far"),
        )
    )
