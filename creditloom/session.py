"""Spark session builder with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job exceeds the default codegen cache size of 100 classes, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # On a local disk, listing date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # A per-session class loader is unnecessary in one process and slows codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Parquet and zip have built-in checksums; Hadoop's .crc files would double the file count.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Favor throughput over short GC pauses for batch workloads.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Without `local_cores`, the master and all resource settings are left to `spark-submit`.
    """
    builder = SparkSession.builder.appName("creditloom").config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
