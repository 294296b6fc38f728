"""A Spark session with the settings the jobs are designed for.

Adaptive execution re-plans at run time from measured sizes: it broadcasts a
join side only when its shuffled size is under the broadcast threshold (and
keeps a sort-merge join otherwise), coalesces small shuffle partitions and
splits skewed ones.  ``spark.checkpoint.dir`` must name a folder every executor
can reach; the jobs read it from the session and never set it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of shuffle partitions after coalescing and skew splitting.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
    # Joins under 64 MiB measured size become broadcast joins at run time.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    # Scan splits of 256 MiB keep task counts manageable on large tables.
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
    # Arrow batches to Python tasks (the workbook decoder carries whole files per
    # row) are cut by size as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "256m",
    # Streaming state (running totals, seen ids) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "varejo", master: str | None = None, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULTS` overridden by ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
