"""Land raw rows as typed records, collecting control totals without a second scan."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.cleaning import Rules, validate_records
from creditloom.operators.observed import rule_failures, write_with_control_totals
from creditloom.operators.rows import union_by_name
from creditloom.plans.ingest.feeds import APPLICATIONS, DRAWDOWNS, Feed
from creditloom.plans.ingest.records import application_rules, drawdown_rules
from creditloom.runtime import run_concurrently
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable


def run_counted_landing(tables: Tables, out: str) -> DataFrame:
    """Clean, validate and write both feeds' raw rows, then publish and return their control totals.

    All versions are kept and exact duplicates are dropped. For each `source_table`, the totals have
    one row for `valid` records, one for `invalid` records and one for each rule's failures.
    """
    spark = tables[APPLICATIONS.table].sparkSession

    def land_feed(feed: Feed, rules: Rules) -> DataFrame:
        validated_df = validate_records(
            feed.clean(tables[feed.table].distinct()), rules
        )
        validity_conditions = {
            "valid": F.col("is_valid"),
            "invalid": ~F.col("is_valid"),
        }
        table = VersionedTable(spark, f"{out}/{feed.table}")
        totals_df = write_with_control_totals(
            validated_df, table.replace, validity_conditions | rule_failures(rules)
        )
        return totals_df.select(F.lit(feed.table).alias("source_table"), "*")

    totals_dfs = run_concurrently(
        spark,
        partial(land_feed, APPLICATIONS, application_rules()),
        partial(land_feed, DRAWDOWNS, drawdown_rules()),
    )
    return VersionedTable(spark, f"{out}/controls").replace(union_by_name(totals_dfs))
