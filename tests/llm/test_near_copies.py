"""Groups equal those of comparing every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import near_copies as nc
from tessera.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n=4):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def groups(docs, n=4, percent=85):
    sets = [shingles(t, n) for _, t in docs]
    of = list(range(len(docs)))

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    for i, j in combinations(range(len(docs)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
            of[root(i)] = root(j)
    least = {}
    for i, (d, _) in enumerate(docs):
        least[root(i)] = min(least.get(root(i), 10**9), d)
    return {(d, len(sets[i]), least[root(i)]) for i, (d, _) in enumerate(docs)}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_matches_all_pairs(spark, scratch):
    rng = random.Random(6)
    docs = []
    for length in (3, 5, 8, 9, 12, 20, 35, 60, 100, 200, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(500)}" for _ in range(length)]
            docs.append(" ".join(base))
            for _ in range(9):  # copies of copies, around the limit
                base = edited(rng, base, rng.randrange(1 + length // 40 + (length > 8)))
                docs.append("\n".join(base[: len(base) - rng.randrange(2)]).upper())
    docs += ["same words all over again here"] * 5 + ["", None, None, " ", "x", "X", "word " * 30_000]
    docs = list(enumerate(docs))
    rng.shuffle(docs)
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as id", "1 as node").write.parquet(f"{scratch}/documents.parquet")
    got = {tuple(r) for r in nc.document_groups(spark, scratch).collect()}
    want = groups(docs)
    assert got == want
    kept = nc.drop_near_copies(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert kept.columns == ["doc_id", "text", "id", "node"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({w[2] for w in groups(docs, 5, 80)})


def test_both_allocations_give_the_same_groups(spark, monkeypatch):
    assert {nc.allocation(b, 80, 1.0)[2] for b in range(6)} != {nc.allocation(b, 80, 0.0)[2] for b in range(6)}
    rng = random.Random(9)
    docs = []
    for length in (20, 40, 90):
        for _ in range(10):
            base = [f"w{rng.randrange(900)}" for _ in range(length)]
            docs += [(len(docs) + i, " ".join(edited(rng, base, rng.randrange(3)))) for i in range(5)]
    df = spark.createDataFrame(docs, "id long, text string")
    want = groups(docs, 5, 80)
    for share in (0.0, 1.0):
        monkeypatch.setattr(nc, "crowded_share", lambda names, share=share: share)
        assert {tuple(r) for r in nc.near_copies(df, 5, 80).collect()} == want


def test_copies_with_a_tenth_replaced_go(spark, scratch):
    base = [f"w{i}" for i in range(200)]
    docs = [(1, " ".join(base)), (2, " ".join([*base[:180], *[f"new{i}" for i in range(20)]])), (3, " ".join(base[100:]))]
    kept = nc.drop_near_copies(spark, spark.createDataFrame(docs, "doc_id long, text string"), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


@pytest.mark.parametrize(("percent", "crowded"), [(85, 1.0), (80, 1.0), (80, 0.1), (85, 0.0)])
def test_signatures_meet_for_every_alike_pair(percent, crowded):
    rng = np.random.default_rng(3)
    for size in [*range(6, 60), 90, 150, 400, 1000]:
        for _ in range(20):
            base = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
            apart = int(rng.integers(0, nc.most_apart(2 * size, percent) + 1))
            new = rng.integers(0, 2**63, apart // 2, dtype=np.uint64)
            other = np.unique(np.concatenate([base[apart - apart // 2 :], new]))
            common = len(np.intersect1d(base, other))
            if 100 * common >= percent * (len(base) + len(other) - common):
                assert len(np.intersect1d(nc.signatures(base, percent, crowded), nc.signatures(other, percent, crowded)))


def test_sketches_tell_long_related_texts_apart():
    rng = np.random.default_rng(4)
    for size in (505, 1000, 1500, 3000):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        new = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
        alike = np.append(base, new(size // 20))  # at some sizes with a longer sketch
        related = [np.append(base[: size * 7 // 10], new(size * 3 // 10)) for _ in range(3)]
        sets = [base, alike, *related]
        table = pa.table({
            "node": range(5), "label": range(5), "n_shingles": [len(s) for s in sets], "sketch": [nc.sketch(s) for s in sets],
        })
        for nearest in (True, False):
            pairs = nc.candidates(table, np.array([0, 5]), nearest, 80)
            assert pairs.to_pydict() == {"a": [0], "b": [1]}


def test_buckets_of_the_same_nodes_are_compared_once(spark, scratch):
    met = [(s, n) for s in range(40) for n in ((1, 2) if s % 2 else (1, 2, 3))] + [(50, 1), (50, 3)]
    found = nc.different_buckets(spark.createDataFrame(met, "signature long, node long")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (50, 1), (50, 3)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 140)}}


def test_odd_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (4, None)], "id long, text string")
    got = {(r.id, r.n_shingles, r.component_id) for r in nc.near_copies(df).collect()}
    assert got == {(None, 2, 4), (4, 2, 4), (4, 0, 4)}
    assert nc.near_copies(df.limit(0)).count() == 0
