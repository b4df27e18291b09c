"""Membership matching and conversion reports for target whitelists.

Lists overlap and contain duplicate customers, so they are always deduplicated or aggregated per
customer before a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present, holds
from creditloom.functions.dates import month_of
from creditloom.functions.numbers import money_sum, ratio
from creditloom.operators.codes import assign_risk_tier
from creditloom.operators.filters import Criteria, filter_by_profile
from creditloom.operators.joins import lookup_join
from creditloom.plans.metrics.conversion import (
    conversion_measures,
    conversion_rates,
    link_drawdowns,
)
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

TARGET_DIMENSIONS = ("month_start", "product", "risk_tier", "home_region")


def match_whitelist(
    applications: DataFrame, whitelist: DataFrame, mode: str = "flag"
) -> DataFrame:
    """Keep, drop or flag applications from whitelisted customers, depending on `mode`.

    `flag` mode adds `is_listed`, `list_count` and `listed_in_time`, which is true if the customer
    was added to a list on or before the application date.
    """
    if mode not in ("flag", "keep", "drop"):
        raise ValueError(f"mode must be 'flag', 'keep' or 'drop', not {mode!r}")
    members = whitelist.groupBy("customer_id").agg(
        F.count_distinct("list_name").cast("int").alias("list_count"),
        F.min("added_on").alias("listed_since"),
    )
    joined = lookup_join(
        applications, members, ["customer_id"], spread_by=["application_id"]
    )
    is_listed = F.col("list_count").isNotNull()
    if mode != "flag":
        return joined.filter(is_listed if mode == "keep" else ~is_listed).select(
            *applications.columns
        )
    return joined.select(
        *applications.columns,
        is_listed.alias("is_listed"),
        F.coalesce("list_count", F.lit(0)).alias("list_count"),
        holds(F.col("listed_since") <= F.col("biz_date")).alias("listed_in_time"),
    )


def whitelist_conversion(
    whitelist: DataFrame, applications: DataFrame, drawdowns: DataFrame
) -> DataFrame:
    """Compute the funnel of new members who applied, were approved and drew, per list and upload date.

    Each customer is counted once per list, on their earliest `added_on` date. Only applications
    on or after that date are included.
    """
    members = (
        whitelist.filter(all_present("customer_id", "added_on"))
        .groupBy("customer_id", "list_name")
        .agg(F.min("added_on").alias("added_on"))
    )
    # Pre-aggregate by customer and date to cap a pooled account's join fan-out at one row per day.
    daily_activity = (
        link_drawdowns(applications, drawdowns)
        .groupBy("customer_id", "biz_date")
        .agg(*conversion_measures())
    )
    is_attributable = F.col("biz_date") >= F.col("added_on")
    return (
        members.join(daily_activity, "customer_id", "left")
        .groupBy("customer_id", "list_name", "added_on")
        .agg(
            F.max(is_attributable).alias("applied"),
            F.max(is_attributable & (F.col("approved") > 0)).alias("was_approved"),
            F.max(is_attributable & (F.col("drawn") > 0)).alias("borrowed"),
            money_sum("drawn_amount", is_attributable).alias("drawn_amount"),
        )
        .groupBy("list_name", "added_on")
        .agg(
            F.count("*").alias("members"),
            F.count_if("applied").alias("applicants"),
            F.count_if("was_approved").alias("approved_members"),
            F.count_if("borrowed").alias("borrowers"),
            money_sum("drawn_amount").alias("drawn_amount"),
        )
        .select("*", ratio("conversion_rate", "borrowers", "members"))
    )


def compute_target_conversion(
    tables: Tables, list_names: Sequence[str], criteria: Criteria, dims: Sequence[str]
) -> DataFrame:
    """Compute conversion metrics for customers on any of `list_names` who match `criteria`.

    Criteria may reference any profile column or `risk_tier`. Dimensions may also reference
    application columns and `month_start`. Customers are filtered first, so only their applications
    are processed downstream.
    """
    profiles = assign_risk_tier(tables["customer_profile"], tables["tier_band"])
    entries = tables["whitelist"].filter(F.col("list_name").isin(list(list_names)))
    member_ids = entries.select("customer_id").distinct()
    target_customers = filter_by_profile(profiles, criteria).join(
        member_ids, "customer_id", "left_semi"
    )
    applications = tables["credit_application"].withColumn(
        "month_start", month_of("biz_date")
    )
    matched = lookup_join(
        applications, target_customers, ["customer_id"], ["application_id"], how="inner"
    )
    customer_count = F.count_distinct("customer_id").alias("customers")
    report = conversion_rates(
        link_drawdowns(matched, tables["drawdown"]), dims, [customer_count]
    )
    leading_cols = [*dims, "applications", "customers"]
    return report.select(*leading_cols, *report.drop(*leading_cols).columns)


def run_target_segment_report(
    tables: Tables,
    out: str,
    list_names: Sequence[str],
    criteria: Criteria = (),
    dims: Sequence[str] = TARGET_DIMENSIONS,
) -> DataFrame:
    """Overwrite `target_segments` with the `compute_target_conversion` result and read it back."""
    report = compute_target_conversion(tables, list_names, criteria, dims)
    return VersionedTable(report.sparkSession, f"{out}/target_segments").replace(report)
