"""Writing tables: append, atomic replace, per-date snapshots and keyed merges.

Tables are Parquet catalog tables.  ``append`` adds rows and keeps everything
already stored (how the daily jobs store snapshots).  ``replace`` writes a
complete new version into its own folder and only then points the table at it,
so a failed run leaves the previous complete version readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table.replace("`", ""))


def append(df: DataFrame, table: str) -> None:
    """Add the rows to the table, creating it from the DataFrame's schema if missing."""
    if exists(df.sparkSession, table):
        cols = df.sparkSession.table(table).columns
        df.select(*cols).write.insertInto(table)
    else:
        df.write.format("parquet").saveAsTable(table)


def _database_location(spark: SparkSession, table: str) -> str:
    parts = table.replace("`", "").split(".")
    db = parts[0] if len(parts) == 2 else spark.catalog.currentDatabase()
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def location(spark: SparkSession, table: str) -> str | None:
    """Folder that holds the table's current version; None for a missing table."""
    if not exists(spark, table):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()
    return described["data_type"].rstrip("/").rsplit("/", 1)[-1]


def _new_version(spark: SparkSession, table: str) -> str:
    """A folder for a new version of the table's rows."""
    name = table.replace("`", "").split(".")[-1]
    return f"{_database_location(spark, table)}/{name}__versions/v-{uuid.uuid4().hex}"


def replace(df: DataFrame, table: str, before_switch: Callable[[str], None] | None = None) -> None:
    """Replace the table's rows atomically.

    The new rows go to a new version folder; the catalog entry is switched to it
    in one metadata operation after the write committed.  Readers see either the
    old or the new version, never a partial one.  ``before_switch`` gets the new
    version's name, as :func:`location` will return it, while readers still see the old one.
    """
    spark = df.sparkSession
    version = _new_version(spark, table)
    df.write.parquet(version)
    if before_switch is not None:
        before_switch(version.rsplit("/", 1)[-1])
    if exists(spark, table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table.replace("`", ""))
    else:
        spark.catalog.createTable(table.replace("`", ""), path=version, source="parquet")


def write(df: DataFrame, table: str, mode: str = "append") -> None:
    """``append`` keeps stored rows; ``overwrite`` replaces them atomically."""
    if mode == "append":
        append(df, table)
    elif mode == "overwrite":
        replace(df, table)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def replace_partitions(df: DataFrame, table: str, partition: str) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    spark = df.sparkSession
    if not exists(spark, table):
        df.limit(0).write.format("parquet").partitionBy(partition).saveAsTable(table)
    cols = spark.table(table).columns
    # Catalog inserts take the overwrite mode from the session, not from writer options.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*cols).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, before)


def replace_partition(df: DataFrame, table: str, partition: str, value: str) -> None:
    """Replace the rows of one partition; without new rows the partition ends up empty."""
    spark = df.sparkSession
    if not exists(spark, table):
        df.limit(0).write.format("parquet").partitionBy(partition).saveAsTable(table)
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != partition)
    spark.sql(
        f"INSERT OVERWRITE {table} PARTITION ({partition} = '{value}') SELECT {cols} FROM {{rows}}", rows=df
    )


def switch_partitions(df: DataFrame, table: str, partition: str, values: Sequence[str]) -> None:
    """Replace the rows of the named partitions, each in one step; no other partition is read or written.

    The new rows go to a folder of their own, and each partition's catalog entry is pointed at
    its part of it once all are written.  So ``df`` may read the table, and a stop leaves every
    partition with either all its old or all its new rows.  Named partitions without rows in
    ``df`` end up empty.
    """
    spark = df.sparkSession
    if not exists(spark, table):
        df.limit(0).write.format("parquet").partitionBy(partition).saveAsTable(table)
    version = _new_version(spark, table)
    rows = df.select(*spark.table(table).columns)
    rows.write.partitionBy(partition).parquet(version)
    # One row per partition that has rows.
    filled = {row[0] for row in spark.read.schema(rows.schema).parquet(version).select(partition).distinct().collect()}
    for value in values:
        place = f"{version}/{partition}={value}"
        if value not in filled:
            rows.drop(partition).limit(0).write.parquet(place)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({partition} = '{value}') LOCATION '{place}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = '{value}') SET LOCATION '{place}'")
    spark.catalog.refreshTable(table.replace("`", ""))
