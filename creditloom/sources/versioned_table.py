"""Parquet tables with atomic full overwrites and incremental batch merges."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import all_of
from creditloom.runtime import estimate_size_bytes, fits_broadcast
from creditloom.sources.files import Folder
from creditloom.sources.journal import Journal

_SNAPSHOT_PREFIX = "snapshot-"


class VersionedTable:
    """A merge-on-read table: a snapshot plus later batches, each in an immutable directory.

    A directory is committed only once it is recorded in the journal, so an interrupted write
    leaves the last committed version readable and a redelivered batch is applied only once.

    A merge writes only its batch, regardless of table size. `resolve` combines the snapshot with
    the batches, for example by keeping the latest row per key. It must preserve its input
    columns, and its output must be a valid substitute for its input in later merges.

    If `resolve` processes each value of `keys` independently, a read resolves only the keys in
    the batches, provided they can be broadcast. Other snapshot rows pass through unchanged.

    Every `compact_every` merges, the batches are compacted into a new snapshot if they have
    reached the size of the current one or their keys can no longer be broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        keys: Sequence[str] = (),
        compact_every: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_journal")
        self._resolve = resolve
        self._keys = keys
        self._compact_every = compact_every

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._journal.steps())

    def applied_batches(self) -> list[str]:
        """Return the names of all merged batches, oldest first."""
        return [
            step
            for step in self._journal.steps()
            if not step.startswith(_SNAPSHOT_PREFIX)
        ]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the current rows. `key_filter` may drop entire keys before they are resolved."""
        snapshot, batches = self._live_folders()
        if not snapshot and not batches:
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        if not batches:
            return key_filter(self._scan(snapshot))
        if not snapshot or not self._has_few_keys(batches):
            return self._resolve(key_filter(self._scan(snapshot + batches)))

        snapshot_df = key_filter(self._scan(snapshot))
        changes_df = self._scan(batches)
        changed_keys_df = F.broadcast(
            changes_df.select(F.struct(*self._keys).alias("_touched"))
        )
        keys_match = all_of(
            F.col(key).eqNullSafe(F.col("_touched")[key]) for key in self._keys
        )
        affected_df = snapshot_df.join(changed_keys_df, keys_match, "left_semi")
        resolved_df = self._resolve(affected_df.unionByName(key_filter(changes_df)))
        return snapshot_df.join(changed_keys_df, keys_match, "left_anti").unionByName(
            resolved_df
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them read back from storage."""
        folder = self._write(rows)
        self._journal.record(_SNAPSHOT_PREFIX + folder, folder)
        return self._scan([folder])

    def merge(self, batch_name: str, rows: DataFrame) -> bool:
        """Merge a named batch idempotently. Returns False if it was already applied."""
        if batch_name.startswith(_SNAPSHOT_PREFIX):
            raise ValueError(f"a batch's name may not start with {_SNAPSHOT_PREFIX!r}")
        if batch_name in self._journal.steps():
            return False
        self._journal.record(batch_name, self._write(rows))
        if self._is_due_for_compaction():
            self.compact()
        return True

    def compact(self) -> DataFrame:
        """Compact the merged batches into a new snapshot and return it read back from storage."""
        return self.replace(self.read()) if self._live_folders()[1] else self.read()

    def superseded_folders(self) -> list[str]:
        """List directories the current version no longer uses, for retention cleanup."""
        snapshot, batches = self._live_folders()
        unused = [
            name
            for name in self._journal.steps().values()
            if name not in snapshot + batches
        ]
        return [f"{self._folder.path}/{name}" for name in unused]

    def _has_few_keys(self, batches: list[str]) -> bool:
        return bool(self._keys) and fits_broadcast(
            self._scan(batches).select(*self._keys)
        )

    def _is_due_for_compaction(self) -> bool:
        snapshot, batches = self._live_folders()
        if len(batches) % self._compact_every:
            return False
        exceeds_broadcast_limit = bool(self._keys) and not self._has_few_keys(batches)
        return exceeds_broadcast_limit or self._size(batches) >= self._size(snapshot)

    def _scan(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in folders]
        return self._spark.read.schema(self._folder.table_schema()).parquet(*paths)

    def _size(self, folders: list[str]) -> int:
        return estimate_size_bytes(self._scan(folders))

    def _write(self, rows: DataFrame) -> str:
        self._folder.claim_for_table(rows.schema)
        name = uuid.uuid4().hex[:16]
        rows.write.parquet(f"{self._folder.path}/{name}")
        return name

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the directories of the latest snapshot, if any, and of subsequent batches."""
        snapshot, batches = [], []
        for step, folder in self._journal.steps().items():
            if step.startswith(_SNAPSHOT_PREFIX):
                snapshot, batches = [folder], []
            else:
                batches.append(folder)
        return snapshot, batches
