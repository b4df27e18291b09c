"""Base class for tables updated by a stream with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.sources.tables import SCHEMAS
from creditloom.sources.versioned_table import VersionedTable


class StreamingTable(ABC):
    """A table stored in `folder` alongside the checkpoint of the stream that updates it.

    After a failure, Spark replays the last micro-batch with the same batch ID. The table tracks
    the IDs it has merged, so that batch is applied exactly once.
    """

    # Maps each streaming source table to its arrival timestamp column.
    sources: ClassVar[Mapping[str, str]]
    # Key columns that `resolve` merges rows on, for tables that grow with the input.
    keys: ClassVar[Sequence[str]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = VersionedTable(spark, f"{folder}/table", self.resolve, self.keys)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams, one per source, into the rows of each micro-batch."""

    @abstractmethod
    def resolve(self, rows: DataFrame) -> DataFrame:
        """Combine the table's rows with merged changes; see `VersionedTable`."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to merge into the table for one micro-batch."""
        return self.resolve(batch_df)

    def read(self) -> DataFrame:
        """Return the result as of the last merged micro-batch."""
        return self.table.read()

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch idempotently, skipping it if it was already applied."""
        if not self.table.merge(f"batch-{batch_id}", self.changes(batch_df, batch_id)):
            # Spark only commits streaming state when the batch is computed, so it must still run.
            batch_df.write.format("noop").mode("append").save()

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the stream. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.merge)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def follow(
        self, inbox: str, files_per_batch: int = 10_000, **trigger
    ) -> StreamingQuery:
        """Start streaming the Parquet files that arrive in `<inbox>/<table>` for each source."""

        def read_stream(name: str) -> DataFrame:
            reader = self.spark.readStream.schema(SCHEMAS[name])
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                f"{inbox}/{name}"
            )

        return self.start(*map(read_stream, self.sources), **trigger)
