"""Customer segment queries over a directory of input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.numbers import safe_ratio
from creditloom.operators import codes
from creditloom.operators.filters import Criteria, select_groups
from creditloom.plans.segments import (
    breakdowns,
    customers,
    profiles,
    search,
    velocity,
    whitelists,
)
from creditloom.runtime import new_scratch_path
from creditloom.sources.tables import ParquetTables

CUSTOMER_GROUPS = {
    "prime": [
        {"column": "home_region", "equals": "东岚区"},
        {"column": "segment", "in": ["SALARIED", "SMALL_BUSINESS"]},
        {"column": "risk_score", "range": [5000, 10000]},
    ],
    "unscored": [{"column": "risk_score", "is_null": True}],
    "everyone": [],
    "nobody": [{"column": "segment", "in": []}],
}

TARGET_LISTS = ("target", "pilot")
TARGET_CRITERIA = (
    {"column": "segment", "in": ["SALARIED", "SELF_EMPLOYED", "SMALL_BUSINESS"]},
)


def filter_by_profile(
    spark: SparkSession, data_dir: str, groups: Mapping[str, Criteria] = CUSTOMER_GROUPS
) -> DataFrame:
    """Return the customers matching each group's profile criteria, supplied at runtime."""
    members = select_groups(ParquetTables(spark, data_dir)["customer_profile"], groups)
    return members.select(
        "criteria_name", "customer_id", "home_region", "segment", "risk_score"
    )


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's profile, tier, whitelists, credit history, latest rate and balance."""
    output_dir = new_scratch_path(spark, "customer-master")
    return customers.run_customer_master(ParquetTables(spark, data_dir), output_dir)


def assign_risk_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a risk-pricing tier to each customer."""
    tables = ParquetTables(spark, data_dir)
    scores = tables["customer_profile"].select("customer_id", "risk_score")
    return codes.assign_risk_tier(scores, tables["tier_band"])


def attach_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each application with its customer's profile attributes and risk tier."""
    tables = ParquetTables(spark, data_dir)
    return profiles.with_risk_tier(
        tables["credit_application"], tables, "application_id"
    ).select(
        "application_id",
        "customer_id",
        "product",
        "biz_date",
        "has_profile",
        "home_region",
        "home_city",
        "segment",
        "risk_score",
        "risk_tier",
    )


def amount_to_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's ratio of amount to monthly income; null if there is no income."""
    tables = ParquetTables(spark, data_dir)
    applications = tables["credit_application"]
    customer_profiles = tables["customer_profile"]
    return profiles.attach_profile(
        applications, customer_profiles, "application_id"
    ).select(
        "application_id",
        "amount",
        "monthly_income",
        safe_ratio("amount", "monthly_income").alias("months_of_income"),
    )


def match_whitelist(
    spark: SparkSession, data_dir: str, mode: str = "flag"
) -> DataFrame:
    """Match applications against customer whitelists, flagging the matches by default."""
    tables = ParquetTables(spark, data_dir)
    applications = tables["credit_application"].select(
        "application_id", "customer_id", "biz_date"
    )
    return whitelists.match_whitelist(applications, tables["whitelist"], mode).drop(
        "biz_date"
    )


def whitelist_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each whitelist upload who then applied, were approved and drew down."""
    tables = ParquetTables(spark, data_dir)
    return whitelists.whitelist_conversion(
        tables["whitelist"], tables["credit_application"], tables["drawdown"]
    )


def target_segment_report(
    spark: SparkSession,
    data_dir: str,
    list_names: Sequence[str] = TARGET_LISTS,
    criteria: Criteria = TARGET_CRITERIA,
    dims: Sequence[str] = whitelists.TARGET_DIMENSIONS,
) -> DataFrame:
    """Report conversion of whitelisted target customers by month, product, risk tier and region."""
    tables = ParquetTables(spark, data_dir)
    output_dir = new_scratch_path(spark, "targets")
    sheet = whitelists.run_target_segment_report(
        tables, output_dir, list_names, criteria, dims
    )
    return sheet.drop("overall_rate", "utilisation")


def aggregate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of credit metrics by product, channel and risk tier, including subtotals."""
    dims = ["product", "channel", "risk_tier"]
    return breakdowns.build_credit_cube(ParquetTables(spark, data_dir), dims)


def rollup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payouts by region, city and segment, with subtotals and a grand total."""
    tables = ParquetTables(spark, data_dir)
    levels = ["home_region", "home_city", "segment"]
    return breakdowns.build_payout_rollup(
        tables["drawdown"], tables["customer_profile"], levels
    )


def top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 borrowers by outstanding balance for each product and region."""
    tables = ParquetTables(spark, data_dir)
    return breakdowns.get_top_exposures(tables["drawdown"], tables["customer_profile"])


def tier_mix_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the applicants' risk-tier distribution relative to the first month."""
    return breakdowns.tier_mix_stability(ParquetTables(spark, data_dir))


def application_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its customer's trailing 1-, 7- and 30-day application counts."""
    return velocity.compute_application_velocity(
        ParquetTables(spark, data_dir)["credit_application"]
    )


def segment_search(
    spark: SparkSession,
    data_dir: str,
    dims: Sequence[str] = search.SEARCH_DIMENSIONS,
    min_applications: int = search.MIN_APPLICATIONS,
    min_share: float = search.MIN_SHARE,
) -> DataFrame:
    """Compare each segment over `dims` that meets minimum support with the overall portfolio."""
    applications = search.enrich_applications(ParquetTables(spark, data_dir))
    return search.search_segments(applications, dims, min_applications, min_share)


def standout_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segments whose conversion differs significantly from all their parent segments."""
    output_dir = new_scratch_path(spark, "segment-search")
    return search.run_segment_search(ParquetTables(spark, data_dir), output_dir)[
        "standouts"
    ]
