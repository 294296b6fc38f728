"""Rows without an id, shared ids and clashing columns in the mix and the quality filter."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.texts import prose
from varejo.llm import mixing, quality


def test_rows_without_an_id_keep_their_sources_budget(spark):
    """Every other row lacks its id, and two sources share ids."""
    rows = [(None if i % 2 else i // 4, " ".join(prose(i, 5 + i % 9)), "ab"[i % 4 // 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    want = {r["source"]: r["taken"] for r in mixing.source_mix(docs).groupBy("source").agg(F.sum("taken").alias("taken")).collect()}
    got = mixing.mixed_documents(docs).groupBy("source").agg(F.sum("epoch_words").alias("words")).collect()
    assert {r["source"]: r["words"] for r in got} == want


def test_repeated_rows_share_their_words(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s")] * 5 + [(2, "e f", "t")], "doc_id long, text string, source string")
    taken = mixing.source_mix(docs).agg(F.sum("taken")).first()[0]
    assert 0 <= taken - mixing.mixed_documents(docs).agg(F.sum("epoch_words")).first()[0] < 6


def test_documents_may_have_a_column_named_like_the_label(spark):
    rows = [(i, ("good prose " if i % 2 else "#### $$$$ ") * 30, 7) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    net = quality.learn_quality(docs, spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int"))
    assert {r["doc_id"] % 2 for r in quality.keep_good_documents(docs, net).collect()} == {1}
