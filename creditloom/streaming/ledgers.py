"""Streaming reconciliation of the two ledgers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import all_present, differs, first_matching_name
from creditloom.functions.dates import day_of
from creditloom.operators import reconcile
from creditloom.operators.joins import lookup_join
from creditloom.operators.reconcile import SIDES
from creditloom.operators.rows import repeat_rows, union_sources
from creditloom.sources.versioned_table import VersionedTable
from creditloom.streaming.live_table import StreamingTable

# Matching entries must be posted within this window, so they fall on the same or adjacent days.
POSTING_WINDOW = timedelta(hours=24)

_ENTRY_COLUMNS = ("posted_at", "amount")


class StreamingReconciliation(StreamingTable):
    """An incremental full outer join of ledger entries posted within 24 hours of each other.

    A stream-stream join would either drop late postings or keep unbounded state for both ledgers.
    Instead, postings are stored and each micro-batch is joined only to those from the same or
    adjacent days. An entry is emitted as unmatched on arrival, and that row is retracted once a
    match is found. Identical entries and output rows are stored once, with a count in `copies`.
    """

    sources = {"ledger_left": "posted_at", "ledger_right": "posted_at"}
    keys = ("application_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._postings = VersionedTable(spark, f"{folder}/postings")

    def prepare(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return (
            union_sources(dict(zip(SIDES, (left_df, right_df))), "side")
            .filter(all_present("application_id"))
            .select(
                "side",
                "application_id",
                day_of("posted_at").alias("day"),
                *_ENTRY_COLUMNS,
            )
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            F.count("*").alias("copies")
        )
        tagged_df = counts_df.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        # Sort by day so that later batches can skip irrelevant days using Parquet statistics.
        self._postings.merge(f"batch-{batch_id}", tagged_df.sortWithinPartitions("day"))

        postings_df = self._postings.read().withColumn(
            "entry", F.struct(*_ENTRY_COLUMNS)
        )
        new_df = postings_df.filter(F.col("batch_no") == batch_id)
        unmatched_df = new_df.select(
            "application_id",
            *[
                F.when(F.col("side") == side, F.col("entry")).alias(side)
                for side in SIDES
            ],
            "copies",
        )
        changes_df = _sum_pair_counts(
            unmatched_df.unionByName(
                _build_pair_changes(new_df, postings_df), allowMissingColumns=True
            )
        )
        # An entry matched in the batch it arrived in needs no unmatched row.
        return changes_df.filter(differs("withdrawn_from", F.lit(batch_id)))

    def resolve(self, rows: DataFrame) -> DataFrame:
        return _sum_pair_counts(rows).filter(F.col("withdrawn_from").isNull())

    def read(self) -> DataFrame:
        outcome = first_matching_name(
            {
                reconcile.LEFT_ONLY: F.col("right").isNull(),
                reconcile.RIGHT_ONLY: F.col("left").isNull(),
                reconcile.AMOUNT_MISMATCH: differs("left.amount", "right.amount"),
            },
            reconcile.MATCH,
        )
        return repeat_rows(self.table.read(), "copies").select(
            "application_id",
            *[
                F.col(side)[name].alias(f"{side}_{name}")
                for name in _ENTRY_COLUMNS
                for side in SIDES
            ],
            outcome.alias("outcome"),
        )


def _sum_pair_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("application_id", *SIDES).agg(
        F.sum("copies").alias("copies"), F.min("withdrawn_from").alias("withdrawn_from")
    )


def _build_pair_changes(new_df: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return a row for each new pair, plus retractions for both entries' unmatched rows.

    `withdrawn_from` is the ID of the batch in which the retracted entry arrived.
    """
    posting = F.struct("entry", "copies", "batch_no")
    is_left = F.col("side") == "left"
    probe_df = new_df.select(
        "application_id",
        F.when(is_left, "right").otherwise("left").alias("side"),
        F.explode(F.sequence(F.date_sub("day", 1), F.date_add("day", 1))).alias("day"),
        posting.alias("new"),
    )
    days = probe_df.agg(F.collect_set("day")).first()[0]
    join_keys = ["application_id", "side", "day"]
    candidates_df = postings_df.filter(F.col("day").isin(days)).select(
        *join_keys, posting.alias("found")
    )

    new, candidate = F.col("new"), F.col("found")
    in_window = F.abs(new.entry.posted_at - candidate.entry.posted_at) <= F.lit(
        POSTING_WINDOW
    )
    # Entries in the same batch match in both directions; keep only the match with a left candidate.
    is_canonical_pair = is_left | (candidate.batch_no < new.batch_no)
    pairs_df = lookup_join(probe_df, candidates_df, join_keys, ["new"], "inner").filter(
        in_window & is_canonical_pair
    )
    left = F.when(is_left, candidate).otherwise(new)
    right = F.when(is_left, new).otherwise(candidate)

    def build_change(**values: Column) -> Column:
        names = (*SIDES, "copies", "withdrawn_from")
        return F.struct(*[values.get(name, F.lit(None)).alias(name) for name in names])

    changes = F.array(
        build_change(
            left=left.entry, right=right.entry, copies=new.copies * candidate.copies
        ),
        build_change(left=left.entry, withdrawn_from=left.batch_no),
        build_change(right=right.entry, withdrawn_from=right.batch_no),
    )
    return pairs_df.select("application_id", F.inline(changes))
