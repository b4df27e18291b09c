"""Streaming tables built from the process event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.domain import CLOSE, DISBURSE, STAGES
from creditloom.functions.columns import all_present
from creditloom.functions.dates import day_of, hour_of
from creditloom.operators.joins import semi_join
from creditloom.plans.process.monitor import MAX_WAIT
from creditloom.runtime import materialize
from creditloom.sources.versioned_table import VersionedTable
from creditloom.streaming.live_table import StreamingTable

LATE_AFTER = timedelta(hours=1)


class StageCounts(StreamingTable):
    """Total and late event counts per hour and stage.

    An event may be redelivered at any time, so events are deduplicated against a separate table
    rather than the state store. A duplicate has the same timestamp as the original, so each batch
    is only compared with previously seen events from the same days.
    """

    sources = {"process_event": "logged_at"}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = VersionedTable(spark, f"{folder}/seen")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(all_present("ts")).select(
            "event_id",
            day_of("ts").alias("day"),
            hour_of("ts").alias("hour_start"),
            "stage",
            (F.col("logged_at") > F.col("ts") + F.lit(LATE_AFTER)).alias("is_late"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        events = materialize(batch_df.distinct(), "arrived")
        tagged_df = events.withColumn("batch_no", F.lit(batch_id).cast("bigint"))
        # Sort by day so later batches can skip irrelevant days using Parquet statistics.
        self._seen.merge(f"batch-{batch_id}", tagged_df.sortWithinPartitions("day"))

        days = events.agg(F.collect_set("day")).first()[0]
        seen_df = self._seen.read().filter(
            (F.col("batch_no") < batch_id) & F.col("day").isin(days)
        )
        # Filter previously seen events map-side so that only duplicates are shuffled.
        duplicate_ids = semi_join(seen_df.select("event_id"), events.select("event_id"))
        return (
            events.join(duplicate_ids, "event_id", "left_anti")
            .groupBy("hour_start", "stage")
            .agg(
                F.count("*").alias("event_count"),
                F.count_if("is_late").alias("late_count"),
            )
        )

    def resolve(self, rows: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("event_count", "late_count")]
        return rows.groupBy("hour_start", "stage").agg(*sums)


class CaseProgress(StreamingTable):
    """The current stage of each case. A late-arriving older event never overwrites a newer stage.

    Each event maps to a partial aggregate, and a case's aggregates can be merged in any order.
    The stream therefore needs no state other than the table itself.
    """

    sources = {"process_event": "logged_at"}
    keys = ("case_id",)

    def prepare(self, events: DataFrame) -> DataFrame:
        stage = F.col("stage")
        return events.filter(
            all_present("case_id", "ts") & stage.isin(*STAGES, CLOSE)
        ).select(
            "case_id",
            F.col("ts").alias("first_ts"),
            F.struct("ts", "event_id", "stage").alias("latest"),
            stage.isin(DISBURSE, CLOSE).alias("finished"),
        )

    def resolve(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy("case_id").agg(
            F.min("first_ts").alias("first_ts"),
            F.max("latest").alias("latest"),
            F.max("finished").alias("finished"),
        )

    def read(self, max_wait: timedelta = MAX_WAIT) -> DataFrame:
        """Return all cases, marking open ones idle for over `max_wait` of event time `overdue`."""
        cases = self.table.read().select(
            "case_id",
            "first_ts",
            F.col("latest.stage").alias("current_stage"),
            F.col("latest.ts").alias("current_ts"),
            "finished",
        )
        cutoff = cases.agg(F.max("current_ts") - F.lit(max_wait)).scalar()
        return cases.withColumn(
            "overdue", ~F.col("finished") & (F.col("current_ts") < cutoff)
        )
