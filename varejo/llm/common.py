"""Helpers shared by the corpus operators: word rules and tables kept between steps."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.jobs.workspace import shared_root
from varejo.sources.tables import read_table

# A word is a run of characters other than these six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a tables folder."""
    return read_table(spark, tables_dir, "documents")


def word_count(text: Column) -> Column:
    """Number of words; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def single_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, GAP, " ")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    Later steps read the stored rows, so a lost executor costs no recomputation of
    earlier steps and values that depend on task order stay fixed.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/varejo/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that the frame does not have yet."""
    taken = {c.lower() for c in df.columns}
    while any(c.startswith(name.lower()) for c in taken):
        name = f"_{name}"
    return name


_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
}


def record_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Arrow batch of row tuples; ``schema`` lists plain Spark types (``name type, ...``)."""
    fields = [part.split() for part in schema.split(",")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    arrays = [pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])
