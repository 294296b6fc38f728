"""From raw documents to a training mix, in five stages.

Every stage takes the documents that the stage before kept and is written as Parquet
before the next one starts, so a lost executor never repeats a finished stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from varejo.jobs.workspace import shared_root
from varejo.llm import decontamination, exact_dedup, mixing, quality, simhash
from varejo.llm.common import documents
from varejo.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labelled ones, rejects."""
    return quality.keep_good_documents(docs, quality.learn_from_tables(spark, tables_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop later copies of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table; each stage's result is kept as Parquet."""
    folder = f"{shared_root(spark)}/varejo/corpus-{uuid.uuid4().hex[:12]}"
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
