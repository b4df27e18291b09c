"""Linked customer account groups and loan renewal chains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import is_paid_out, is_unsettled
from creditloom.functions.numbers import change_in_bp, money_sum, coalesce_money
from creditloom.operators.graphs import connected_components, find_roots
from creditloom.operators.joins import lookup_join
from creditloom.runtime import materialize

LINKING_TOKENS = ("phone_token", "device_token")
AGE_BAND_DAYS = 30


def shared_token_edges(
    profiles_df: DataFrame, token_cols: Sequence[str] = LINKING_TOKENS
) -> DataFrame:
    """Build edges connecting customers that share a non-empty value in one of `token_cols`.

    Each customer is linked only to the smallest customer id with the same token, so a kiosk used
    by n customers produces n - 1 edges instead of one per pair.
    """
    tokens_df = profiles_df.select(
        "customer_id", F.posexplode(F.array(*token_cols)).alias("kind", "token")
    ).filter(F.col("token") != "")
    shared_tokens_df = (
        tokens_df.groupBy("kind", "token")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    return (
        lookup_join(
            tokens_df,
            shared_tokens_df,
            ["kind", "token"],
            spread_by=["customer_id"],
            how="inner",
        )
        .filter(F.col("customer_id") != F.col("first_holder"))
        .select(F.col("first_holder").alias("a"), F.col("customer_id").alias("b"))
    )


def linked_customer_groups(
    profiles_df: DataFrame, drawdowns_df: DataFrame
) -> DataFrame:
    """Group customers into connected components by shared phone or device.

    `group_id` is the group's smallest customer id and `group_unsettled` is its total unsettled
    balance. Only linked customers are included in the graph; the rest form singleton groups.
    """
    balances_df = (
        drawdowns_df.filter(is_paid_out() & is_unsettled())
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("unsettled"))
    )
    components_df = connected_components(shared_token_edges(profiles_df)).toDF(
        "customer_id", "component"
    )
    customers_df = materialize(
        profiles_df.select("customer_id")
        .join(balances_df, "customer_id", "left")
        .join(components_df, "customer_id", "left"),
        "customers",
    )
    linked_df = customers_df.filter(F.col("component").isNotNull())
    groups_df = linked_df.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
        money_sum("unsettled").alias("group_unsettled"),
    )
    singletons_df = customers_df.filter(F.col("component").isNull()).select(
        "customer_id",
        F.col("customer_id").alias("group_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        coalesce_money("unsettled").alias("group_unsettled"),
    )
    members_df = lookup_join(
        linked_df, groups_df, ["component"], spread_by=["customer_id"]
    )
    return singletons_df.unionByName(members_df.select(*singletons_df.columns))


def renewal_links(drawdowns_df: DataFrame) -> DataFrame:
    """Build an edge from each renewal payout (`node`) to the payout it refinanced (`parent`).

    The parent must have been requested strictly earlier than the renewal, which prevents cycles.
    """
    payouts_df = drawdowns_df.filter(is_paid_out())
    parents_df = payouts_df.select(
        F.col("drawdown_id").alias("renews_id"),
        F.col("requested_at").alias("parent_requested_at"),
    )
    renewals_df = payouts_df.filter(F.col("renews_id").isNotNull())
    return (
        lookup_join(
            renewals_df,
            parents_df,
            ["renews_id"],
            spread_by=["drawdown_id"],
            how="inner",
        )
        .filter(F.col("parent_requested_at") < F.col("requested_at"))
        .select(F.col("drawdown_id").alias("node"), F.col("renews_id").alias("parent"))
    )


def renewal_chains(drawdowns_df: DataFrame) -> DataFrame:
    """Trace each payout through `renewal_links` to its original loan (`root_id`).

    `age_days` is the number of days between the original loan and the payout, and `change_bp` is
    the cumulative change in annual rate, in basis points.
    """
    payouts_df = drawdowns_df.filter(is_paid_out())
    edges_df = renewal_links(drawdowns_df)
    loan_terms = F.struct("drawdown_id", "draw_date", "annual_rate")
    root_terms_df = payouts_df.select(
        F.col("drawdown_id").alias("root"), loan_terms.alias("original")
    )
    chains_df = lookup_join(
        find_roots(edges_df), root_terms_df, ["root"], spread_by=["node"]
    )

    original_terms = F.coalesce("original", loan_terms)
    return payouts_df.join(
        chains_df, F.col("drawdown_id") == F.col("node"), "left"
    ).select(
        "drawdown_id",
        original_terms.drawdown_id.alias("root_id"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("renewals"),
        F.date_diff("draw_date", original_terms.draw_date).alias("age_days"),
        change_in_bp("annual_rate", original_terms.annual_rate).alias("change_bp"),
    )


def loan_book_aging(
    drawdowns_df: DataFrame, band_days: int = AGE_BAND_DAYS
) -> DataFrame:
    """Aggregate the unsettled balance by product, booked age band and true age band.

    Refinancing resets the booked age, which can understate the age of the debt; true age is
    measured from the start of the renewal chain. Ages are computed as of the latest payout date
    and reported as the lower bound of their band.
    """
    payouts_df = drawdowns_df.filter(is_paid_out())

    def floor_to_band(days: Column) -> Column:
        return (F.floor(days / band_days) * band_days).cast("int")

    return (
        payouts_df.filter(is_unsettled())
        .withColumn(
            "age", F.date_diff(payouts_df.agg(F.max("draw_date")).scalar(), "draw_date")
        )
        .join(renewal_chains(drawdowns_df), "drawdown_id")
        .groupBy(
            "product",
            floor_to_band(F.col("age")).alias("booked_age_from"),
            floor_to_band(F.col("age") + F.col("age_days")).alias("true_age_from"),
        )
        .agg(
            F.count("*").alias("draws"),
            F.count_if(F.col("renewals") > 0).alias("renewed_draws"),
            money_sum("amount").alias("unsettled_amount"),
        )
    )
