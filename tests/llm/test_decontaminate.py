"""Leaks equal those of a plain comparison of every window."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm.decontaminate import document_leaks, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(own) - n + 1):
                if own[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    ids.add(item_id)
    ids = sorted(str(i) for i in ids if i is not None)
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def save(spark, docs, items, scratch):
    spark.createDataFrame(docs, "doc_id long, text string, id string, fingerprint string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string, n_words string").write.parquet(f"{scratch}/benchmark.parquet")


def test_matches_plain_comparison(spark, scratch):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "x'y", "A"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30, 60]))) for i in range(30)]
    items += [(100, None), (101, "?!"), (102, "only"), (None, items[4][1]), (5, items[6][1]), (103, "a a a a a a a a a a a a")]
    docs = []
    for i in range(150):
        parts = [text(rng.randrange(0, 40))]
        for _ in range(rng.randrange(3)):
            w = words(rng.choice(items)[1])
            start = rng.randrange(len(w) + 1)
            parts += [", ".join(w[start : start + rng.choice([8, 9, 10, 14, 60])]).upper().replace("É", "é"), text(5)]
        docs.append((i, " ".join(parts)))
    docs += [(200, None), (201, ""), (202, "a " * 40_000), (203, docs[3][1]), (None, docs[3][1]), (None, docs[3][1])]
    save(spark, [(*d, None, None) for d in docs], [(*i, "x") for i in items], scratch)
    got = sorted((r for r in document_leaks(spark, scratch).collect()), key=str)
    items = [i for i in items if i[0] != 103] + [(103, "a " * 10)]
    want = [(d, *(brute_force(t, items) if d != 202 else (40_000, 40_000, 1, hashlib.sha256(b"103").hexdigest(), True))) for d, t in docs]
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: str(got[0].__class__(**dict(zip(got[0].__fields__, r)))))
    kept = drop_contaminated(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert sorted((r.doc_id or -1) for r in kept.collect()) == sorted((w[0] or -1) for w in want if not w[5])


def test_empty_tables(spark, scratch):
    save(spark, [(1, "some words", None, None)], [], scratch)
    assert [r.n_hit for r in document_leaks(spark, scratch).collect()] == [0]
    save(spark, [], [(1, "some words", None)], f"{scratch}/none")
    assert document_leaks(spark, f"{scratch}/none").count() == 0
