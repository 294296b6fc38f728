"""Readers of the input tables, each with its declared schema.

A table is one Parquet dataset ``<name>.parquet`` inside a tables folder.  Reading
with the declared schema (instead of inferring it) makes a file whose column types do
not fit fail the read, naming the file; a column missing from a file is read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from varejo import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale fact table ``vendas``: six sale columns, source file and load time."""
    return read_table(spark, tables_dir, "vendas", schemas.FACT)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived post search results, nesting kept."""
    return read_table(spark, tables_dir, "posts", schemas.ARCHIVED_POST)


def post_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full-text lookup: one untruncated text per post id."""
    return read_table(spark, tables_dir, "post_texts", schemas.POST_TEXT)


def workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing of the workbook landing folders."""
    return read_table(spark, tables_dir, "workbook_files", schemas.WORKBOOK_FILE)


def workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell text of the data rows of every sheet of the readable workbooks."""
    return read_table(spark, tables_dir, "workbook_rows", schemas.WORKBOOK_ROW)


def workbook_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store that each workbook comes from."""
    return read_table(spark, tables_dir, "workbook_stores", schemas.WORKBOOK_STORE)
