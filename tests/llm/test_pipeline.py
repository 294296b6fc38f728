"""The corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline
from varejo.llm.common import documents


def test_pipeline_keeps_document_columns_until_the_mix(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = documents(spark, folder)
    columns, count = docs.columns, docs.count()
    result = corpus_pipeline.run(spark, folder)
    assert set(columns) < set(result.columns)
    ids = {r["doc_id"] for r in result.select("doc_id").distinct().collect()}
    assert 0.3 * count < len(ids) < count
