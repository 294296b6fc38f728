"""Relational database source and sink over JDBC.

Connection settings (``url``, ``user``, ``password``, ``driver`` ...) always come
from the caller; nothing is hard-coded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, options: Mapping[str, str], query: str) -> DataFrame:
    """Run a SELECT in the database and return its rows.

    The query runs remotely, so filters and aggregates in it are pushed to the
    database.  Timestamps without zone come back as ``timestamp_ntz``.
    """
    return (
        spark.read.format("jdbc")
        .options(**dict(options))
        .option("query", query)
        .option("preferTimestampNTZ", "true")
        .load()
    )


def read_table_partitioned(
    spark: SparkSession,
    options: Mapping[str, str],
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
) -> DataFrame:
    """Read a whole table with ``partitions`` parallel range queries on ``column``."""
    return (
        spark.read.format("jdbc")
        .options(**dict(options))
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
        .option("preferTimestampNTZ", "true")
        .load()
    )


def write_table(df: DataFrame, options: Mapping[str, str], table: str, mode: str = "append") -> None:
    """Write rows to a database table, creating it when missing; ``append`` keeps old rows."""
    df.write.format("jdbc").options(**dict(options)).option("dbtable", table).mode(mode).save()
