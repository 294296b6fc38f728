"""Namespace and table lifecycle: create the database and the five typed empty
tables (facts and four summaries), describe them and drop a table on request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from varejo import schemas


def create_namespace(spark: SparkSession, database: str, location: str | None = None, use: bool = False) -> None:
    """Create the database if missing; with ``use`` make it the session's current one."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    if use:
        spark.catalog.setCurrentDatabase(database)


def table_schemas(fact: T.StructType) -> dict[str, T.StructType]:
    """The five tables: ``sales`` takes the first six columns of the given fact schema."""
    sale = T.StructType([T.StructField(f.name, f.dataType, True) for f in fact.fields[:6]])
    result = {schemas.SALES_TABLE: sale}
    for name, table in schemas.SUMMARY_TABLES.items():
        result[table] = schemas.SUMMARY_SCHEMAS[name]
    return result


def create_tables(spark: SparkSession, database: str, fact: T.StructType) -> list[str]:
    """Create the five empty Parquet tables; creating one that exists fails."""
    created = []
    for table, schema in table_schemas(fact).items():
        name = f"{database}.{table}"
        spark.catalog.createTable(name, source="parquet", schema=schema)
        created.append(name)
    return created


def describe(spark: SparkSession, tables: list[str]) -> DataFrame:
    """One row per table and column: position from 1 in declared order, type, nullability.

    Built from catalog metadata only; no table data is read.
    """
    rows = []
    for name in tables:
        for pos, col in enumerate(spark.catalog.listColumns(name), start=1):
            rows.append((name.split(".")[-1], pos, col.name, col.dataType, bool(col.nullable)))
    schema = "table_name string, position int, column_name string, data_type string, nullable boolean"
    return spark.createDataFrame(rows, schema)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
