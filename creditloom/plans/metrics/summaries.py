"""Credit and drawdown summary reports. Counts and amounts are exact."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.domain import (
    APPROVED,
    FAILED,
    PENDING,
    PROCESSING,
    REJECTED,
    SUCCESS,
    has_status,
    is_approved,
    is_paid_out,
)
from creditloom.functions.columns import ColumnOrName, holds
from creditloom.functions.numbers import money_sum, ratio
from creditloom.operators.aggregates import top_n_with_share


def approval_measures() -> list[Column]:
    """Return aggregate expressions for `applications`, `approved` and `approved_amount`."""
    return [
        F.count("*").alias("applications"),
        F.count_if(is_approved()).alias("approved"),
        money_sum("amount", is_approved()).alias("approved_amount"),
    ]


def approval_rate() -> Column:
    """Return the ratio of approvals to all applications, including pending ones."""
    return ratio("approval_rate", "approved", "applications")


def _status_counts(statuses: Mapping[str, str]) -> list[Column]:
    """Return a count per listed status, plus `other_status` so the counts sum to the total."""
    is_known_status = holds(F.col("status").isin(*statuses.values()))
    counts = [
        F.count_if(has_status(status)).alias(name) for name, status in statuses.items()
    ]
    return [*counts, F.count_if(~is_known_status).alias("other_status")]


def credit_summary(
    credit_df: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate applications, distinct applicants, status counts and approved amount."""
    statuses = {"approved": APPROVED, "rejected": REJECTED, "pending": PENDING}
    return credit_df.groupBy(*group_cols).agg(
        F.count("*").alias("applications"),
        F.count_distinct("customer_id").alias("applicants"),
        *_status_counts(statuses),
        money_sum("amount", is_approved()).alias("approved_amount"),
    )


def drawdown_summary(
    drawdowns_df: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate requests, distinct borrowers, status counts, payout amount and success rate."""
    statuses = {"succeeded": SUCCESS, "failed": FAILED, "processing": PROCESSING}
    summary_df = drawdowns_df.groupBy(*group_cols).agg(
        F.count("*").alias("requests"),
        F.count_distinct("customer_id").alias("borrowers"),
        *_status_counts(statuses),
        money_sum("amount", is_paid_out()).alias("paid_amount"),
    )
    return summary_df.select("*", ratio("success_rate", "succeeded", "requests"))


def reject_reason_ranking(
    credit_df: DataFrame, group_cols: Sequence[str], top_n: int = 5
) -> DataFrame:
    """Return the top rejection reasons per group, with their share of the group's rejections."""
    reason = F.coalesce("reject_reason", F.lit("UNKNOWN")).alias("reject_reason")
    reason_counts_df = (
        credit_df.filter(has_status(REJECTED))
        .groupBy(*group_cols, reason)
        .agg(F.count("*").alias("rejections"))
    )
    return top_n_with_share(
        reason_counts_df, group_cols, "rejections", "reject_reason", top_n
    )
