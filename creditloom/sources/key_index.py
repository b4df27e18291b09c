"""An index for looking up a small set of IDs without scanning the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.joins import semi_join
from creditloom.sources.files import TABLE_FILE, Folder

IDS_PER_BLOCK = 2**16

_BUCKET_COLUMN = "shelf"


class KeyIndex:
    """An append-only index of narrow rows with integer keys, stored as partitioned Parquet.

    Blocks of `block_ids` consecutive keys are assigned round-robin to a fixed number of buckets
    (`shelves`), each a partition directory. IDs mostly increase over time, so a nightly batch
    touches few buckets if the block size is close to the batch size. A key may have any number of
    entries and duplicates are harmless, so an interrupted write can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        block_ids: int = IDS_PER_BLOCK,
        shelves: int = 1024,
    ):
        self._folder = Folder(spark, path)
        self._key = key
        self._block_ids = block_ids
        self._shelves = shelves

    def exists(self) -> bool:
        """Return whether the index has been written, even if it is empty."""
        return self._folder.has(TABLE_FILE)

    def add(self, entries_df: DataFrame) -> None:
        """Append entries without reading or rewriting existing ones."""
        layout = {
            "key": self._key,
            "block_ids": self._block_ids,
            "shelves": self._shelves,
        }
        self._folder.claim_for_table(entries_df.schema, **layout)
        bucketed_df = entries_df.withColumn(_BUCKET_COLUMN, self._shelf()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, self._key)
        sorted_df.write.partitionBy(_BUCKET_COLUMN).parquet(self._folder.path, "append")

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return all entries matching `keys_df`, pruning the scan by bucket and key range."""
        key = self._key
        root = self._folder.path
        schema = self._folder.table_schema()
        buckets, min_key, max_key = keys_df.agg(
            F.collect_set(self._shelf()), F.min(key), F.max(key)
        ).first()
        names = {f"{_BUCKET_COLUMN}={bucket}" for bucket in buckets}.intersection(
            self._folder.names()
        )
        entries_df = self._folder.spark.read.schema(schema).parquet(
            *[f"{root}/{n}" for n in names]
        )
        in_range_df = entries_df.filter(
            F.col(key).between(F.lit(min_key), F.lit(max_key))
        )
        return semi_join(in_range_df, keys_df.select(key))

    def _shelf(self) -> Column:
        block = F.call_function("div", self._key, F.lit(self._block_ids))
        return F.pmod(block, F.lit(self._shelves))
