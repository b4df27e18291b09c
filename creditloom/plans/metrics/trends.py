"""Trend metrics: approval rate alerts, mix/rate decomposition and active applicants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import mark_ratio, ratio
from creditloom.operators.calendar import day_range_window, add_rate_alerts
from creditloom.plans.metrics.summaries import approval_measures, approval_rate
from creditloom.scope import FULL_SCOPE, Scope
from creditloom.sources.daily_table import DailyTable
from creditloom.sources.tables import Tables

# A sketch keeps 2**14 hashes: exact up to that many customers, 0.8% standard error beyond.
SKETCH_SIZE_BITS = 14


def approval_rate_alerts(credit_df: DataFrame) -> DataFrame:
    """Compare each product's daily approval rate to the prior four weeks; see `add_rate_alerts`."""
    daily_df = credit_df.groupBy("biz_date", "product").agg(*approval_measures())
    rates_df = daily_df.select("*", approval_rate())
    alerts_df = add_rate_alerts(
        rates_df, ["product"], "biz_date", "approved", "applications"
    )
    return alerts_df.drop("approved", "approved_amount")


def approval_rate_bridge(credit_df: DataFrame, group_col: str = "channel") -> DataFrame:
    """Decompose each product's month-over-month change in approval rate by `group_col`.

    `mix_effect` measures the change in a group's share of applications, and `rate_effect` the
    change in its approval rate. Each change is weighted by the other factor's two-month mean
    (Kitagawa, 1955), so a month's effects sum to the total change. A month is reported only if the
    previous month also has data.
    """
    month_keys = ["product", "month_start"]
    comparison_df = (
        credit_df.groupBy(
            "product", month_of("biz_date").alias("month_start"), group_col
        )
        .agg(*approval_measures())
        .withColumn("months_ago", F.explode(F.lit([0, 1])))
        .withColumn("month_start", F.add_months("month_start", "months_ago"))
    )

    def build_share_and_rate(prefix: str, months_ago: int) -> list[Column]:
        applications, approved = (
            F.sum(F.when(F.col("months_ago") == months_ago, F.col(name)).otherwise(0))
            for name in ("applications", "approved")
        )
        monthly_total = F.sum(applications).over(Window.partitionBy(*month_keys))
        return [
            ratio(f"{prefix}share", applications, monthly_total),
            ratio(f"{prefix}rate", approved, applications),
        ]

    share = F.col("share")
    previous_share = F.col("previous_share")
    # A group present in only one of the two months contributes only to the mix effect.
    rate = F.coalesce("rate", "previous_rate")
    previous_rate = F.coalesce("previous_rate", "rate")
    return (
        comparison_df.groupBy(*month_keys, group_col)
        .agg(*build_share_and_rate("previous_", 1), *build_share_and_rate("", 0))
        .filter(all_present(share, previous_share))
        .select(
            "*",
            mark_ratio(
                (share - previous_share) * (rate + previous_rate) / 2, "mix_effect"
            ),
            mark_ratio(
                (rate - previous_rate) * (share + previous_share) / 2, "rate_effect"
            ),
        )
    )


def run_applicant_sketches(
    tables: Tables, out: str, scope: Scope = FULL_SCOPE
) -> DailyTable:
    """Write a fixed-size theta sketch of applicants for each day and product.

    Distinct counts are not additive but sketches can be merged, so any period can later be
    estimated from this table alone.
    """
    credit_df = tables["credit_application"]
    sketches_df = credit_df.groupBy("biz_date", "product").agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE_BITS).alias("applicants")
    )
    table = DailyTable(
        credit_df.sparkSession, f"{out}/applicant_sketches", "biz_date", by_month=True
    )
    table.replace(sketches_df, scope)
    return table


def active_applicants(
    sketches_df: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct applicants per product over each trailing window in `window_days`."""
    estimates = {}
    for days in window_days:
        window = day_range_window(["product"], "biz_date", 1 - days, 0)
        merged_sketch = F.theta_union_agg("applicants", SKETCH_SIZE_BITS).over(window)
        estimates[f"applicants_{days}d"] = F.theta_sketch_estimate(merged_sketch)
    return sketches_df.withColumns(estimates).drop("applicants")
