"""Replay stored tables into a streaming table to rebuild it or test checkpoint recovery."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import day_of
from creditloom.runtime import run_concurrently, create_temp_folder
from creditloom.sources.files import Folder
from creditloom.sources.tables import Tables
from creditloom.streaming.live_table import StreamingTable


def _stage_batches(
    rows: DataFrame, arrival_col: str, deliveries: int, path: str
) -> None:
    """Write the rows partitioned by batch, assigning arrival dates to batches round-robin."""
    batch_index = F.pmod(F.unix_date(day_of(arrival_col)), F.lit(deliveries))
    rows.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(path)
    # Write an empty file so that even an empty table triggers a batch and produces a result.
    rows.limit(0).write.mode("append").parquet(f"{path}/delivery=0")


def _deliver_batch(root: Folder, table_names: Iterable[str], batch_index: int) -> None:
    """Move one staged batch of all the given tables into the inbox with a single rename."""
    root.make(f"packed/{batch_index}")
    for name in table_names:
        partition_dir = f"staged/{name}/delivery={batch_index}"
        root.make(partition_dir)
        root.move(partition_dir, f"packed/{batch_index}/{name}")
    root.make("inbox")
    root.move(f"packed/{batch_index}", f"inbox/{batch_index}")


def replay(target: StreamingTable, tables: Tables, deliveries: int = 3) -> DataFrame:
    """Stream the full source tables into a new `target` with one restart and return the result.

    Each batch contains dates from across the history, so most rows arrive far out of order.
    """
    if deliveries < 2:
        raise ValueError("a stop needs at least one delivery before it and one after")
    root = Folder(target.spark, create_temp_folder(target.spark, "replay"))
    staging_tasks = [
        partial(
            _stage_batches,
            tables[name],
            arrival_col,
            deliveries,
            f"{root.path}/staged/{name}",
        )
        for name, arrival_col in target.sources.items()
    ]
    run_concurrently(target.spark, *staging_tasks)

    for first_batch, *remaining_batches in (range(deliveries - 1), [deliveries - 1]):
        _deliver_batch(root, target.sources, first_batch)
        query = target.follow(f"{root.path}/inbox/*")
        try:
            query.processAllAvailable()
            for batch_index in remaining_batches:
                _deliver_batch(root, target.sources, batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
    target.table.compact()
    return target.read()
