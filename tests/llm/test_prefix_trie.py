"""Trees of shared beginnings against a plain version over all prefixes. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from tessera.llm import prefix_trie as pt

SCHEMA = "conv_id long, turn long, role string, text string, size long, name string"


def plain(turns, others=()):
    order = lambda r: (r[1] is not None, r[1] or 0)
    said = {i: [] for i in {r[0] for r in turns if r[0] is not None} | set(others)}
    for r in sorted(turns, key=order):
        if r[0] is not None:
            said[r[0]].append((r[2] or "", r[3] or ""))
    nodes = {}
    for i, own in said.items():
        for d in range(len(own) + 1):
            nodes.setdefault(tuple(own[:d]), []).append(i)
    out = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaf = lambda p: not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in nodes)
        ends = sorted(i for i in members if len(said[i]) == len(path))
        out[min(members), len(path)] = (
            min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below), sum(map(leaf, below)),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        )
    return out


def found(df):
    rows = df.collect()
    out = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(out) == len(rows)
    return out


def frame(spark, turns):
    return spark.createDataFrame([(*r, 1, "x") for r in turns], SCHEMA)


def test_matches_all_prefixes(spark):
    random.seed(3)
    turns = []
    for i in range(300):
        for t in range(random.randrange(7)):
            turns.append((i * 7 + 1, t, random.choice(["user", "assistant", None]), random.choice(["", "yes", "no 漢", None])))
    turns += [(5000, t, "user", f"only here {t}") for t in range(400)]
    others = [2, 9, 5000, 6001]
    ids = spark.createDataFrame([(i,) for i in others], "conv_id long")
    assert found(pt.prefix_trie(frame(spark, turns).repartition(5), ids, shard=40)) == plain(turns, others)


def test_small_shards_merge(spark):
    turns = [(i, t, "user", "same" if t < 3 else str(i % 3)) for i in range(50) for t in range(4)]
    for shard in (7, 4096):
        assert found(pt.prefix_trie(frame(spark, turns), shard=shard)) == plain(turns)
    ids = sorted({r[0] for r in turns})
    said = [[r[3].encode() for r in turns if r[0] == i] for i in ids]
    nodes = pt.shard_nodes(ids, said, [[4] * 4 for _ in ids])
    assert [nodes["size"][0], nodes["span"][0], nodes["ending"][0]] == [50, len(nodes["at"]), 0]


def test_odd_rows(spark):
    turns = [(1, None, "user", "first"), (1, 0, None, None), (None, 0, "user", "lost"), (2, 3, "user", "first"), (2, 3, "user", "first"), (3, 0, "userf", "irst")]
    assert found(pt.prefix_trie(frame(spark, turns))) == plain(turns)
    assert pt.prefix_trie(frame(spark, [])).collect() == []
    assert found(pt.prefix_trie(frame(spark, []), spark.createDataFrame([(4,)], "conv_id long"))) == plain([], [4])
