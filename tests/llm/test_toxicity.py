"""Held-out accuracy on made-up texts, and odd rows."""

from __future__ import annotations

import random
import zlib

from tessera.llm import toxicity

# Made-up insults of an invented language.
INSULTS = ["grobnik", "grobnak", "zlotty", "murkface", "flurb"]
WORDS = ["ala", "bero", "cind", "dorta", "el", "fas", "gim", "hon", "irt", "jal", "kem", "you"]


def text(rng, toxic):
    words = rng.choices(WORDS, k=rng.randrange(8, 60))
    if toxic:
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def save(spark, docs, labels, scratch):
    spark.createDataFrame(docs, "doc_id long, text string, score string, label string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")


def test_held_out_accuracy(spark, scratch):
    rng = random.Random(2)
    truth = {i: int(i % 5 == 0) for i in range(900)}
    docs = [(i, text(rng, t), "x", None) for i, t in truth.items()]
    odd = [(None, None, None, None), (5000, None, None, None), (5001, "", None, None), (5002, "el " * 30_000, None, None), (5002, "el " * 30_000, None, None)]
    save(spark, docs + odd, [*truth.items(), (5001, None)], scratch)
    got = toxicity.document_toxicity(spark, scratch).collect()
    assert len(got) == len(docs) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)
    held = [r for r in got if r.doc_id in truth and r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.predicted == truth[r.doc_id] for r in held) > 0.95 * len(held)
    kept = toxicity.drop_toxic(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert kept.columns == ["doc_id", "text", "score", "label"]
    assert kept.count() == sum(1 - r.predicted for r in got)


def test_without_labels_or_documents(spark, scratch):
    save(spark, [(1, "el", None, None)], [], scratch)
    assert [r.score for r in toxicity.document_toxicity(spark, scratch).collect()] == [0.0]
    save(spark, [], [], f"{scratch}/none")
    assert toxicity.document_toxicity(spark, f"{scratch}/none").count() == 0
