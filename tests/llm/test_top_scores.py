"""The pivot search returns what scoring every pair returns."""

from __future__ import annotations

import math
import random

from tessera.llm import top_scores


def brute_force(rows, k=5):
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in sound:
        if q % 50 == 0:
            best = sorted((-min(2**63 - 1, sum(x * y for x, y in zip(a, b))), i) for i, b in sound if i != q)[:k]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    return out


def save(spark, rows, scratch):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' as score", "'y' as id").write.parquet(f"{scratch}/embeddings.parquet")


def test_matches_all_pairs(spark, scratch):
    rng = random.Random(3)
    grid = lambda: [rng.randrange(-8, 8) / 8 for _ in range(6)]
    rows = [(i, grid()) for i in range(700)]
    rows[50] = (50, [0.0] * 6)
    rows[1:4] = [(1, None), (2, [1.0, None, 0.0]), (3, [float("nan"), 1.0])]
    rows[4:6] = [(4, [float("inf")] * 6), (5, [1.0, 0.5])]
    save(spark, rows, scratch)
    got = {tuple(r) for r in top_scores.similar_embeddings(spark, scratch).collect()}
    assert got == brute_force(rows)


def test_thousands_of_equal_vectors(spark):
    rng = random.Random(8)
    rows = [(i, [1.0, 0.5] if i % 3 else [rng.randrange(9) / 8, rng.randrange(9) / 8]) for i in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in top_scores.top_scores(top_scores.whole_vectors(df), "id % 50 = 0").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_small_blocks_give_the_same(spark, scratch):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    got = top_scores.top_scores(top_scores.whole_vectors(df), "id % 50 = 0", block_rows=37, pivots=3)
    assert {tuple(r) for r in got.collect()} == brute_force(exact)


def test_blocks_in_partitions_of_their_own(spark):
    """Rows and queries of a block must meet when small shuffle partitions are not merged into one."""
    rng = random.Random(5)
    df = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(4)]) for i in range(300)], "vec_id long, embedding array<float>")
    exact = [(r.vec_id, r.embedding) for r in df.collect()]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        for block_rows in (40, 8192):
            got = top_scores.top_scores(top_scores.whole_vectors(df), "id % 50 = 0", block_rows=block_rows).collect()
            assert {tuple(r) for r in got} == brute_force(exact)
    finally:
        spark.conf.set(merging, before)


def test_empty_few_and_huge(spark, scratch):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_scores.top_scores(top_scores.whole_vectors(df), "id % 50 = 0").count() == 0
    rows = [(0, [2.0**40, 1.0]), (1, [2.0**15, -1.0]), (2, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_scores.top_scores(top_scores.whole_vectors(df), "id % 50 = 0").collect()
    assert {tuple(r) for r in got} == brute_force(rows)
