"""Two-way reconciliation of the process log with the records it should have produced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.domain import DISBURSE, SIGN, is_approved, is_paid_out
from creditloom.functions.columns import all_present, holds, matching_condition_names
from creditloom.operators.rows import union_by_name


def process_record_findings(
    events: DataFrame, credit: DataFrame, drawdowns: DataFrame
) -> DataFrame:
    """Return one row per application id and `finding` where the log and the records disagree.

    The three tables are unioned and aggregated to a few flags per id, so a pooled credit line with
    millions of events costs no more to compare than any other.
    """
    stage, true_lit = F.col("stage"), F.lit(True)
    row_flags = union_by_name(
        [
            events.select(
                F.col("case_id").alias("application_id"),
                true_lit.alias("logged"),
                (stage == SIGN).alias("signed"),
                (stage == DISBURSE).alias("disbursed"),
            ),
            credit.select(
                "application_id",
                true_lit.alias("stored"),
                is_approved().alias("approved"),
            ),
            drawdowns.filter(is_paid_out()).select(
                "application_id", true_lit.alias("paid")
            ),
        ]
    )
    flag_aggs = [
        holds(F.max(name)).alias(name)
        for name in row_flags.drop("application_id").columns
    ]
    findings = matching_condition_names(
        {
            "NOT_LOGGED": F.col("stored") & ~F.col("logged"),
            "UNKNOWN_APPLICATION": F.col("logged") & ~F.col("stored"),
            "SIGNED_WITHOUT_APPROVAL": F.col("signed")
            & F.col("stored")
            & ~F.col("approved"),
            "DISBURSED_WITHOUT_PAYOUT": F.col("disbursed") & ~F.col("paid"),
            "PAID_WITHOUT_DISBURSE": F.col("paid") & ~F.col("disbursed"),
        }
    )
    return (
        row_flags.filter(all_present("application_id"))
        .groupBy("application_id")
        .agg(*flag_aggs)
        .select("application_id", F.explode(findings).alias("finding"))
    )
