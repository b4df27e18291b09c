"""Credit metrics and exposure broken down by customer profile.

Fact rows are pre-aggregated by customer before joining to profiles to avoid join skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.domain import UNTIERED, is_paid_out, is_unsettled
from creditloom.functions.columns import all_present
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import mark_ratio, money_sum, ratio
from creditloom.operators.aggregates import (
    rollup_grouping_sets,
    cube_grouping_sets,
    aggregate_with_distinct_counts,
    top_n_with_share,
)
from creditloom.operators.codes import assign_risk_tier
from creditloom.plans.metrics.book import payout_measures
from creditloom.plans.metrics.summaries import approval_measures, approval_rate
from creditloom.plans.segments.profiles import with_risk_tier
from creditloom.sources.tables import Tables

# Additive smoothing for tier counts, so that an empty tier still has a finite PSI term.
PSI_SMOOTHING = 0.5


def build_credit_cube(tables: Tables, dims: Sequence[str]) -> DataFrame:
    """Aggregate credit metrics for every subset of `dims`.

    Dimensions can be application columns, profile columns or `risk_tier`.
    """
    applications = tables["credit_application"]
    application_dims = [name for name in dims if name in applications.columns]
    totals = applications.groupBy("customer_id", *application_dims).agg(
        *approval_measures()
    )
    with_profiles = totals.join(tables["customer_profile"], "customer_id", "left")
    metrics = assign_risk_tier(with_profiles, tables["tier_band"]).select(
        "customer_id", *dims, "applications", "approved", "approved_amount"
    )
    return aggregate_with_distinct_counts(
        metrics, dims, cube_grouping_sets(dims), "customer_id", applications.count()
    ).select(
        "total_level",
        *dims,
        "applications",
        F.col("members").alias("applicants"),
        "approved",
        "approved_amount",
        approval_rate(),
    )


def build_payout_rollup(
    drawdowns: DataFrame, profiles: DataFrame, levels: Sequence[str]
) -> DataFrame:
    """Roll up payouts over a hierarchy of profile columns; `depth` 0 is the grand total."""
    metrics = (
        drawdowns.filter(is_paid_out())
        .groupBy("customer_id")
        .agg(*payout_measures())
        .join(profiles.select("customer_id", *levels), "customer_id", "left")
    )
    subtotals = aggregate_with_distinct_counts(
        metrics, levels, rollup_grouping_sets(levels), "customer_id", drawdowns.count()
    )
    return subtotals.select(
        (len(levels) - F.bit_count("total_level")).alias("depth"),
        *levels,
        "draws",
        F.col("members").alias("borrowers"),
        "paid_amount",
        "unsettled_amount",
    )


def compute_exposures(drawdowns: DataFrame) -> DataFrame:
    """Compute `draws` and `exposure` for each customer and product with an outstanding balance."""
    return (
        drawdowns.filter(
            is_paid_out() & is_unsettled() & all_present("customer_id", "amount")
        )
        .groupBy("customer_id", "product")
        .agg(F.count("*").alias("draws"), money_sum("amount").alias("exposure"))
        .filter(F.col("exposure") > 0)
    )


def get_top_exposures(
    drawdowns: DataFrame, profiles: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the top borrowers per product and region, with their share of the group's exposure."""
    exposures = compute_exposures(drawdowns).join(
        profiles.select("customer_id", "home_region"), "customer_id", "left"
    )
    return top_n_with_share(
        exposures, ["product", "home_region"], "exposure", "customer_id", top_n
    )


def tier_mix_stability(tables: Tables) -> DataFrame:
    """Compare each tier's share of a product's monthly applications with its first-month share.

    Summing `psi_term` over a month gives its population stability index (PSI). By convention, a
    value above 0.1 indicates moderate drift and a value above 0.25 a significant population shift.
    """
    month_keys = ["product", "month_start"]
    tiers = tables["tier_band"].agg(
        F.array_union(F.collect_list("risk_tier"), F.lit([UNTIERED]))
    )
    tier_counts = (
        with_risk_tier(tables["credit_application"], tables, "application_id")
        .groupBy("product", month_of("biz_date").alias("month_start"), "risk_tier")
        .count()
        .groupBy(*month_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("risk_tier", "count"))).alias(
                "counts"
            )
        )
        .withColumn("tiers", tiers.scalar())
        .withColumn("risk_tier", F.explode("tiers"))
        .withColumn(
            "applications",
            F.coalesce(F.try_element_at("counts", "risk_tier"), F.lit(0)),
        )
    )
    smoothed = F.col("applications") + PSI_SMOOTHING
    tier_window = Window.partitionBy("product", "risk_tier").orderBy("month_start")
    share = F.col("share")
    base_share = F.col("base_share")
    return (
        tier_counts.select(
            *month_keys,
            "risk_tier",
            "applications",
            ratio(
                "share", smoothed, F.sum(smoothed).over(Window.partitionBy(*month_keys))
            ),
        )
        .select("*", mark_ratio(F.first("share").over(tier_window), "base_share"))
        .withColumn("psi_term", (share - base_share) * F.ln(share / base_share))
    )
