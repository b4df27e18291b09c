"""Data quality and delivery audits for the nightly pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import day_of
from creditloom.operators.cleaning import Rules, validate_records, validation_summary
from creditloom.operators.sequences import highest, look_back
from creditloom.operators.skew import HotKeys, find_hot_keys
from creditloom.plans.ingest.records import clean_applications

PULL_KEYS = ("pull_date", "source_db")


def _with_pull_date(rows: DataFrame) -> DataFrame:
    return rows.withColumn("pull_date", day_of("extracted_at"))


def summarize_pull_quality(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Count checked and failed rows per pull date, source database and validation rule."""
    validated_df = validate_records(clean_applications(_with_pull_date(raw_df)), rules)
    loads_df = validated_df.select("load_id", *PULL_KEYS, "failed_rules").distinct()
    return validation_summary(loads_df, rules, PULL_KEYS)


def extract_audit(raw_df: DataFrame) -> DataFrame:
    """Break down each pull's `delivered` row count into five categories that sum to it.

    `repeats` counts duplicate rows. Every other row is compared with the highest previously loaded
    version of its application: `fresh` if there is none, otherwise `newer`, `repulled` or `stale`.
    """
    keys, order_by = ["application_id"], ["load_id"]

    def add_max_prior_version(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        loads_df = df.groupBy(*keys, *order_by, "row_version", *PULL_KEYS).count()
        return look_back(
            loads_df, keys, order_by, {"seen": highest("row_version")}, hot_keys
        )

    versions_df = find_hot_keys(raw_df, keys, order_by).apart(
        _with_pull_date(raw_df), add_max_prior_version
    )
    version = F.col("row_version")
    max_prior_version = F.col("seen")
    return versions_df.groupBy(*PULL_KEYS).agg(
        F.sum("count").alias("delivered"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(max_prior_version.isNull()).alias("fresh"),
        F.count_if(version > max_prior_version).alias("newer"),
        F.count_if(version == max_prior_version).alias("repulled"),
        F.count_if(version < max_prior_version).alias("stale"),
    )
