"""Reconciliation of the legacy database migration, checking for missing or altered records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.columns import differs, matching_condition_names

COMPARED_FIELDS = ("customer_id", "product", "biz_date", "status", "amount")


def migration_findings(
    legacy: DataFrame, credit: DataFrame, cutoff_date: date
) -> DataFrame:
    """Return conformed legacy applications that are missing (NOT_COPIED) or altered (DIFFERENT).

    Only applications dated on or after `cutoff_date` were in scope for migration. `differing` lists
    the fields in which the migrated record differs from its source.
    """
    migrated = credit.select("application_id", F.struct(*COMPARED_FIELDS).alias("copy"))
    target = F.col("copy")
    mismatched_fields = matching_condition_names(
        {
            name: target.isNotNull() & differs(name, target[name])
            for name in COMPARED_FIELDS
        }
    )
    is_missing = target.isNull() & (F.col("biz_date") >= F.lit(cutoff_date))
    finding = F.when(is_missing, "NOT_COPIED").when(
        F.size(mismatched_fields) > 0, "DIFFERENT"
    )
    return (
        legacy.join(migrated, "application_id", "left")
        .select(
            "application_id",
            finding.alias("finding"),
            mismatched_fields.alias("differing"),
            (target.amount - F.col("amount")).alias("amount_difference"),
        )
        .filter(F.col("finding").isNotNull())
    )
