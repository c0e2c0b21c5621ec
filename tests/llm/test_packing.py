"""Packed sequences hold every token once, and related texts lie together."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing, tokens

ODD = [None, "", "  ", "It's don't WE'VE 12.5% é É é ÀÉİ Straße <|endoftext|> a\x1cb", "ΣΑΣ 日本語 ですか  x y", "=-=-=-=-== !!!??? aaaaaaaabbbbbbb", "long " * 30_000, "x" * 500]


def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    t.encode_special_tokens = True
    return t


def test_ids_are_the_tokenizers():
    rng = random.Random(1)
    words = ["".join(rng.choices(rng.choice(["abc", "theinrdo", "é-ü'", ".,!", "0a1"]), k=rng.randrange(1, 16))) for _ in range(20_000)]
    texts = [t for t in ODD if t] + [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    ids, plain = tokens.WordIds(tokens.read_vocabulary(), most=3000), tokenizer()
    for t in texts:
        assert ids.numbers(ids.encode(t)).tolist() == plain.encode(t, add_special_tokens=False).ids


def test_every_token_once_without_padding(spark, scratch):
    rng = random.Random(2)
    topic = lambda i: " ".join(rng.choices([f"{a}{b}" for a in ("zor", "kel", "mip")[i % 3] for b in "aeiou"] + ["the", "of"], k=rng.randrange(1, 400)))
    docs = [*enumerate(ODD), *[(100 + i, topic(i)) for i in range(300)], (None, "twice"), (None, "twice")]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as id", "'y' as start").write.parquet(f"{scratch}/documents.parquet")
    got = packing.document_sequences(spark, scratch).collect()
    plain, pieces, sequences = tokenizer(), defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs[:-2]:
        want, at = (plain.encode(text, add_special_tokens=False).ids if text else []) + [2], 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(want))
            assert r.ids_crc32 == zlib.crc32(np.array(want[at : at + r.length], dtype="<u4").tobytes())
            at += r.length
        assert at == len(want)
    assert len({(r.sequence_id, r.offset) for r in pieces[None]}) == len(pieces[None]) >= 2
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_neighbours_come_first():
    rng = np.random.default_rng(4)
    ids = [rng.integers(0, 50, 40) + 100 * (i % 4) for i in range(80)]
    order = packing.related_order(ids, np.ones(400, dtype=np.float32), 40.0, 400)
    assert sorted(order) == list(range(80))
    assert sum(a % 4 == b % 4 for a, b in zip(order, order[1:])) >= 76


def plain_scores(ids, query, weight, mean):
    """BM25 of every document for all distinct terms of one."""
    return [
        sum(weight[t] * d.count(t) * 2.2 / (d.count(t) + 1.2 * (0.25 + 0.75 * len(d) / mean)) for t in set(ids[query]) & set(d)) for d in ids
    ]


def test_neighbours_score_highest_for_all_terms():
    rng = random.Random(5)
    ids = [[min(int(rng.expovariate(0.02)), 399) for _ in range(rng.choice([1, 30, 300]))] for _ in range(60)]
    weight = np.array([1 + t / 40 for t in range(400)], dtype=np.float32)
    index = packing.Index([np.array(i, dtype=np.uint16) for i in ids], weight, 100.0)
    for query in range(60):
        scores = plain_scores(ids, query, weight, 100.0)
        index.unused[:] = [d != query and d % 7 > 0 for d in range(60)]
        for most in (5, 100):
            found = index.neighbours(query, most)
            want = sorted((scores[d] for d in np.flatnonzero(index.unused) if scores[d]), reverse=True)[:most]
            assert np.allclose([scores[d] for d in found], want, rtol=1e-5)
            assert len(set(found)) == len(want) and index.unused[found].all()


def test_related_documents_meet_from_anywhere(spark):
    # 60 topics of ten documents each, one of every topic in turn; a shard holds about 20 documents.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=6)) for _ in range(900)]
    text = lambda t: " ".join(rng.sample(words[15 * t : 15 * t + 15], 13) * 3 + ["the", "of", "and"] * 5)
    docs = spark.createDataFrame([(i, text(i % 60)) for i in range(600)], "id long, text string").repartition(8, "id")
    sequences = defaultdict(set)
    for r in packing.pack(docs, tokens.read_vocabulary(), window=1024, shard_tokens=3000).select("id", "sequence_id").collect():
        sequences[r.sequence_id].add(r.id)
    together = sum(a % 60 == b % 60 for s in sequences.values() for a in s for b in s if a < b)
    pairs = sum(len(s) * (len(s) - 1) // 2 for s in sequences.values())
    assert together > 0.25 * pairs  # 1.5 % of all pairs are related


def test_one_topic_fills_several_partitions(spark):
    ids = np.arange(200, dtype="<u2").tobytes()
    df = spark.range(20_000).repartition(4).selectExpr("id", f"X'{ids.hex()}' AS ids")
    rare = spark.sparkContext.broadcast((np.ones(300, dtype=np.float32), 200.0))
    sizes = [r["count"] for r in packing.by_topic(df, rare, 2, 8).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 5000


def test_empty_table(spark):
    df = spark.createDataFrame([], "id long, text string")
    assert packing.pack(df, tokens.read_vocabulary()).count() == 0


def test_topics_are_found_once_but_for_a_sample(spark, monkeypatch):
    ids = np.arange(20, dtype="<u2").tobytes()
    df = spark.range(20_000).repartition(4).selectExpr("id", f"X'{ids.hex()}' AS ids")
    rare, found = spark.sparkContext.broadcast((np.ones(300, dtype=np.float32), 20.0)), spark.sparkContext.accumulator(0)
    monkeypatch.setattr(packing, "SAMPLED", 100)
    topic = packing.topic

    def counted(*args):
        found.add(1)
        return topic(*args)

    monkeypatch.setattr(packing, "topic", counted)
    assert packing.by_topic(df, rare, 2, 8).select("id").distinct().count() == 20_000
    assert 20_000 <= found.value < 22_000


def test_a_process_keeps_its_encoder():
    vocabulary = tokens.read_vocabulary()
    assert tokens.word_ids(vocabulary) is tokens.word_ids(tokens.read_vocabulary())


def test_new_words_are_encoded_together(monkeypatch):
    ids, calls = tokens.WordIds(tokens.read_vocabulary()), []
    encode = ids.encode_pieces
    monkeypatch.setattr(ids, "encode_pieces", lambda text: calls.append(text) or encode(text))
    text = " ".join(f"zor{a}{b}kel, Mip{b}" for a in "aeiou" for b in "bcdfg") + " " + "verylong" * 20
    assert ids.encode(text) == ids.encode(text)
    assert calls[0].count(" ") > 50 and len(calls) == 2  # the long word isn't kept
    assert calls[1] == "verylong" * 20 + " "
