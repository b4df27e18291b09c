"""Customer master table: one row per customer, for use by segment filters and target lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_approved, is_paid_out, is_unsettled
from creditloom.functions.columns import all_present, holds
from creditloom.functions.numbers import money_sum, coalesce_money
from creditloom.operators.codes import assign_risk_tier
from creditloom.operators.rows import union_by_name
from creditloom.plans.pricing.changes import PRICE_ORDER
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

PROFILE_LEVELS = ("home_region", "home_city", "segment")


def customer_master(tables: Tables) -> DataFrame:
    """Return each customer's profile, tier, whitelists, credit history, latest rate and balance.

    Each source is pre-aggregated to one row per customer so that pooled accounts do not cause skew.
    The results are then unioned and merged in one aggregation instead of three outer joins.
    """

    def aggregate_by_customer(df: DataFrame, *measures: Column) -> DataFrame:
        return (
            df.filter(all_present("customer_id")).groupBy("customer_id").agg(*measures)
        )

    rate_sort_key = F.when(
        is_approved() & all_present("annual_rate"), F.struct(*PRICE_ORDER)
    )
    sources = [
        tables["customer_profile"].withColumn("has_profile", F.lit(True)),
        aggregate_by_customer(
            tables["whitelist"], F.sort_array(F.collect_set("list_name")).alias("lists")
        ),
        aggregate_by_customer(
            tables["credit_application"],
            F.count("*").alias("applications"),
            F.count_if(is_approved()).alias("approved"),
            F.max("biz_date").alias("last_applied_on"),
            F.max_by("annual_rate", rate_sort_key).alias("latest_rate"),
        ),
        aggregate_by_customer(
            tables["drawdown"],
            F.count_if(is_paid_out()).alias("draws"),
            F.sort_array(F.collect_set(F.when(is_paid_out(), F.col("product")))).alias(
                "products"
            ),
            money_sum("amount", is_paid_out()).alias("paid_amount"),
            money_sum("amount", is_paid_out() & is_unsettled()).alias(
                "unsettled_amount"
            ),
            F.max(F.when(is_paid_out(), F.col("draw_date"))).alias("last_draw_date"),
        ),
    ]
    unioned = union_by_name(sources)
    agg_exprs = [
        F.max(name).alias(name) for name in unioned.drop("customer_id").columns
    ]
    customers = aggregate_by_customer(unioned, *agg_exprs).fillna(
        0, ["applications", "approved", "draws"]
    )
    return assign_risk_tier(customers, tables["tier_band"]).select(
        "customer_id",
        holds("has_profile").alias("has_profile"),
        *PROFILE_LEVELS,
        "risk_tier",
        F.coalesce("lists", F.array()).alias("lists"),
        "applications",
        "approved",
        "last_applied_on",
        "latest_rate",
        "draws",
        F.coalesce("products", F.array()).alias("products"),
        coalesce_money("paid_amount").alias("paid_amount"),
        coalesce_money("unsettled_amount").alias("unsettled_amount"),
        "last_draw_date",
    )


def run_customer_master(tables: Tables, out: str) -> DataFrame:
    """Overwrite the customer master table and return the rows read back from it."""
    customers = customer_master(tables)
    return VersionedTable(customers.sparkSession, f"{out}/customers").replace(customers)
