"""Spark session utilities for shared scratch storage, caching and size estimation."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Target rows per task for `spread`. At this size, sorts and hash tables use a few hundred MB.
ROWS_PER_TASK = 250_000


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM rather than on separate executors."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder that every executor can reach, under `spark.checkpoint.dir`.

    Only a local session without that setting falls back to a temporary folder.
    """
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="creditloom-"))
        base_dir = spark.sparkContext.getCheckpointDir()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory at a `new_scratch_path` that is deleted when the application exits."""
    path = new_scratch_path(spark, prefix)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing `rows` to shared scratch storage that survives executor loss."""
    spark = rows.sparkSession
    path = f"{create_temp_folder(spark, prefix)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all and propagate any failure."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition by `keys`, using `row_count` to target `ROWS_PER_TASK` rows per partition.

    AQE coalesces partitions by compressed size, which leaves each task with millions of narrow
    rows in every downstream sort and aggregation. An explicit partition count prevents this.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    shuffle_partitions = get_shuffle_partitions(spark)
    # At the session's default partition count, Spark would reuse and coalesce an earlier shuffle.
    if num_partitions == shuffle_partitions:
        num_partitions += 1
    return rows.repartition(
        max(
            num_partitions,
            min(shuffle_partitions, spark.sparkContext.defaultParallelism),
        ),
        *keys,
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate that `explain("cost")` shows for `rows`, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
