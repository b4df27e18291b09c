"""Reconcile the ledgers using range checksums and identify the rows that differ."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.checksums import RANGE_KEYS, RangeTree
from creditloom.operators.reconcile import SIDES, both_sides
from creditloom.plans.reconcile.report import with_shared_status
from creditloom.runtime import run_concurrently
from creditloom.scope import Span
from creditloom.sources.tables import Tables
from creditloom.sources.versioned_table import VersionedTable

COMPARED_COLUMNS = (
    "application_id",
    "customer_id",
    "product",
    "biz_date",
    "status",
    "amount",
)
ID_RANGES = RangeTree("application_id")


def align_ledgers(tables: Tables, span: Span = Span()) -> list[DataFrame]:
    """Project both ledgers to a common schema. Unmapped status codes pass through unchanged."""
    left, right = with_shared_status(tables)
    right = right.withColumn("status", F.coalesce("status", "status_code"))
    return [
        span.select(ledger, "posted_at").select(*COMPARED_COLUMNS)
        for ledger in (left, right)
    ]


def run_checksum_reconciliation(
    tables: Tables, out: str, span: Span = Span(), tree: RangeTree = ID_RANGES
) -> dict[str, DataFrame]:
    """Compare the ledgers by checksums of ID ranges, and publish the rows that differ.

    Returns the written tables by name: `left_checksums`, `right_checksums`, the compared `ranges`,
    and `differing_rows`, where `side` is the ledger with more occurrences of a row and `surplus`
    is the difference in count. The ledgers are read twice, so pass stored extracts.

    The comparison covers all postings before the end of `span`, with one output folder per
    cut-off. If the span has a start, the run is incremental: only postings within the span are
    hashed, then merged into the checksums of the run that ended at that start. This assumes
    earlier postings are unchanged; run without a start to verify the full history again.
    """
    ledgers = align_ledgers(tables, Span(end=span.end))
    spark, written = ledgers[0].sparkSession, {}

    def get_table(name: str, cut_off: datetime | None) -> VersionedTable:
        return VersionedTable(spark, f"{out}/{Span(end=cut_off).name}/{name}")

    def publish(name: str, df: DataFrame) -> DataFrame:
        written[name] = get_table(name, span.end).replace(df)
        return written[name]

    def publish_checksums(side: str, postings: DataFrame) -> DataFrame:
        name = f"{side}_checksums"
        if span.start is None:
            return publish(name, tree.checksums(postings))
        previous = get_table(name, span.start).read()
        return publish(
            name, tree.add_up(previous.unionByName(tree.checksums(postings)))
        )

    side_postings = zip(SIDES, align_ledgers(tables, span))
    checksums = run_concurrently(
        spark, *[partial(publish_checksums, *args) for args in side_postings]
    )
    comparison = tree.compare(*checksums)
    differences = publish("differing_rows", tree.differing_rows(*ledgers, comparison))
    columns = [
        *RANGE_KEYS,
        *both_sides("rows"),
        "differing_rows",
        "agrees",
        *both_sides("checksum"),
    ]
    publish("ranges", tree.with_differences(comparison, differences).select(*columns))
    return written
