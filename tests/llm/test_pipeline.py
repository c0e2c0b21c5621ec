"""The stages work on each other's results."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs.count()
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = corpus_pipeline.written(stage(spark, docs, sf001), f"{i}_{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0.5 * before < docs.count() <= before
    name, stage = corpus_pipeline.STAGES[-1]
    packed = stage(spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
