"""Training sequences of related documents, by lexical retrieval.

Token ids are written once. Documents are then ordered by a key that those
with the same characteristic terms tend to share, wherever they lie in the
files. Runs of them form shards, each with an inverted index whose weights
(BM25) use counts over all documents. The document at the start of a sequence
asks its shard's index for unused neighbours, and these fill the sequence; the
last one is cut at its end and goes on as the start of the next.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.llm.tokens import read_vocabulary, word_ids
from tessera.sources.tables import read_table

K1, B = 1.2, 0.75  # BM25's usual constants
TOPIC_TERMS = 64  # a document's best terms, from which its place in the order is drawn
SAMPLED = 300  # documents a partition from which the ranges are drawn
SHARDS_IN_TASK = 64  # at most, where there are more shards than shuffle partitions
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenized(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """id and ids (bytes) of every document, with `end_id` at the end."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(sent.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                some = batch.slice(part, 1000)
                ids = [words.encode(t.as_py()) + words.bytes_of[end_id] for t in some.column("text")]
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    kind = documents.schema["id"].dataType.simpleString()
    return written(documents.select("id", "text").mapInArrow(run, f"id {kind}, ids binary"), "tokens")


def term_counts(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's distinct tokens, and how often it has each."""
    ids = np.sort(ids, kind="stable")  # by radix, for numbers of 16 bits
    start = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return ids[start], np.diff(start, append=len(ids))


def saturated(weight: np.ndarray, times: np.ndarray, length: np.ndarray | int, mean: float) -> np.ndarray:
    """BM25's score of terms that documents of some length have `times` times."""
    return weight * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))


def rarity(tokens: DataFrame, size: int, width: int) -> tuple[np.ndarray, float, int]:
    """Each token's weight by the number of documents that have it; the mean and the total length of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                having[term_counts(np.frombuffer(ids.as_py(), dtype=f"<u{width}"))[0]] += 1
        used = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(having[used])], ["token", "documents"])

    counts = tokens.select("ids").mapInArrow(run, "token long, documents long").groupBy("token").agg(F.sum("documents")).collect()
    total, mean = tokens.agg(F.count(F.lit(1)), F.avg(F.length("ids") / width)).first()
    having = np.zeros(size)
    for token, n in counts:  # no more rows than the vocabulary has tokens
        having[token] = n
    return np.log1p((total - having + 0.5) / (having + 0.5)).astype(np.float32), mean or 1.0, round(total * (mean or 0))


def topic(ids: np.ndarray, weight: np.ndarray, mean: float) -> int:
    """A number that documents with similar best terms tend to share: the two terms that come first in a mixed order."""
    terms, times = term_counts(ids)
    if len(terms) > TOPIC_TERMS:
        terms = terms[np.argpartition(-saturated(weight[terms], times, len(ids), mean), TOPIC_TERMS)[:TOPIC_TERMS]]
    mixed = np.sort(terms.astype(np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0x7FFFFFFF))
    return int(mixed[0]) << 31 | int(mixed[min(1, len(mixed) - 1)])


def by_topic(tokens: DataFrame, rare: Broadcast, width: int, parts: int) -> DataFrame:
    """The rows of `tokens`, related ones close to each other.

    Ranges of (topic, digest of the row) form the partitions, so a topic with
    very many documents is spread over as many as it needs. The ranges are cut
    by a sample, so that only its topics are found twice. Their number is
    given, because copies compress so well that Spark would take them for few.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = [topic(np.frombuffer(ids.as_py(), dtype=f"<u{width}"), *rare.value) for ids in batch.column("ids")]
            ranges = [bisect(ends, key) for key in zip(topics, batch.column("place").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topics, pa.int64()), pa.array(ranges, pa.int32())], names)

    names = ["id", "ids", "place", "topic", "range"]
    layout = f"id {tokens.schema['id'].dataType.simpleString()}, ids binary, place long, topic long, range int"
    rows = tokens.select("id", "ids", F.xxhash64("id", "ids").alias("place"))
    ends: list[tuple[int, int]] = []
    share = min(1.0, SAMPLED * parts / max(tokens.count(), 1))
    seen = sorted((r.topic, r.place) for r in rows.sample(share, seed=1).mapInArrow(run, layout).select("topic", "place").collect())
    ends = [seen[len(seen) * i // parts] for i in range(1, parts)] if seen else []
    placed = rows.mapInArrow(run, layout).repartitionById(parts, F.col("range"))
    return placed.sortWithinPartitions("topic", "place").select("id", "ids")


class Index:
    """The inverted index of one shard."""

    def __init__(self, ids: list[np.ndarray], weight: np.ndarray, mean: float):
        sizes = np.array([len(i) for i in ids])
        size = len(weight)
        pairs, times = np.unique(np.repeat(np.arange(len(ids)), sizes) * size + np.concatenate(ids), return_counts=True)
        document, token = pairs // size, pairs % size
        score = saturated(weight[token], times, sizes[document], mean)
        self.terms = np.searchsorted(document, np.arange(len(ids) + 1))
        self.token = token
        order = np.argsort(token.astype(np.uint32), kind="stable")
        self.document, self.weight = document[order], score[order]
        self.first = np.searchsorted(token[order], np.arange(size + 1))
        # Terms that every eighth document has are kept as rows over all documents, which add up faster.
        common = np.flatnonzero(np.diff(self.first) * 8 > len(ids))
        self.row = np.full(size, -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), len(ids)), dtype=np.float32)
        dense = self.row[token] >= 0
        self.rows[self.row[token[dense]], document[dense]] = score[dense]
        self.unused = np.ones(len(ids), dtype=bool)

    def neighbours(self, document: int, most: int) -> np.ndarray:
        """The `most` unused documents that score highest for all terms of the document, best first."""
        own = self.token[self.terms[document] : self.terms[document + 1]]
        row = self.row[own]
        scores = self.rows[row[row >= 0]].sum(axis=0)
        found = [slice(self.first[t], self.first[t + 1]) for t in own[row < 0]]
        if found:
            scores = scores + np.bincount(
                np.concatenate([self.document[f] for f in found]), np.concatenate([self.weight[f] for f in found]), len(scores)
            )
        scores[~self.unused] = 0
        related = np.flatnonzero(scores)
        if len(related) > most:
            related = related[np.argpartition(-scores[related], most)[:most]]
        return related[np.argsort(-scores[related], kind="stable")]


def related_order(ids: list[np.ndarray], weight: np.ndarray, mean: float, window: int) -> list[int]:
    """All documents of a shard, each sequence's first one followed by its neighbours."""
    index = Index(ids, weight, mean)
    order: list[int] = []
    filled = 0
    for seed in range(len(ids)):
        if not index.unused[seed]:
            continue
        following = [seed]
        while len(following):
            end = (filled // window + 1) * window
            for d in following:
                order.append(int(d))
                index.unused[d] = False
                filled += len(ids[d])
                if filled >= end:
                    break
            following = index.neighbours(order[-1], window)  # each has a token at least
    return order


def cuts(total: int, window: int) -> np.ndarray:
    """Where sequences start and end: full windows, then what is left in powers of two, so that nothing needs padding."""
    out = list(range(0, total + 1, window))
    rest = total % window
    while rest:
        out.append(out[-1] + (1 << rest.bit_length() - 1))
        rest = total - out[-1]
    return np.array(out)


def pack(documents: DataFrame, vocabulary: str, window: int = 4096, end_id: int = 2, shard_tokens: int = 2_000_000) -> DataFrame:
    """Pack `documents` (id of any type, text) into sequences of at most `window` tokens.

    One row per piece: id, start (the document's tokens before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset in
    the sequence. Every token lies in one piece. A null text has only the end
    token; documents with the same id are packed each for itself.
    """
    spec = word_ids(vocabulary)
    tokens = tokenized(documents, vocabulary, end_id)
    size, width = len(spec.bytes_of), spec.width
    weight, mean, total = rarity(tokens, size, width)
    rare = documents.sparkSession.sparkContext.broadcast((weight, mean))
    shards = total // shard_tokens + 1
    parts = max(shards // SHARDS_IN_TASK, min(shards, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        held, ids, filled = [], [], 0
        for batch in batches:
            for i, raw in enumerate(batch.column("ids")):
                ids.append(np.frombuffer(raw.as_py(), dtype=f"<u{width}"))
                held.append(batch.column("id").slice(i, 1))
                filled += len(ids[-1])
                if filled >= shard_tokens:
                    made, out = pieces(held, ids, sequence)
                    yield from out
                    sequence += made
                    held, ids, filled = [], [], 0
        if ids:
            yield from pieces(held, ids, sequence)[1]

    def pieces(held: list[pa.Array], ids: list[np.ndarray], sequence: int) -> tuple[int, list[pa.RecordBatch]]:
        order = related_order(ids, *rare.value, window)
        sizes = np.array([len(ids[d]) for d in order])
        begins = np.append(0, np.cumsum(sizes))
        ends = cuts(int(begins[-1]), window)
        at = np.unique(np.concatenate([begins, ends]))
        start, length = at[:-1], np.diff(at)
        place = np.searchsorted(begins, start, "right") - 1
        number = np.searchsorted(ends, start, "right") - 1
        stream = np.concatenate([ids[d] for d in order]).astype("<u4").tobytes()
        columns = [
            pa.concat_arrays(held).take(pa.array(np.array(order)[place])),
            pa.array(start - begins[place]), pa.array(length),
            pa.array([stream[4 * s : 4 * (s + n)] for s, n in zip(start, length, strict=True)], pa.binary()),
            pa.array(sizes[place]), pa.array(number + sequence), pa.array(start - ends[number]),
        ]
        table = pa.RecordBatch.from_arrays(columns, ["id", *[c.split()[0] for c in PIECES.split(", ")]])
        return len(ends) - 1, [table.slice(i, 1000) for i in range(0, table.num_rows, 1000)]

    kind = documents.schema["id"].dataType.simpleString()
    return by_topic(tokens, rare, width, parts).mapInArrow(run, f"id {kind}, {PIECES}")


def pack_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the given documents with the default vocabulary; one row per piece."""
    return pack(docs.select(F.col("doc_id").alias("id"), "text"), read_vocabulary()).withColumnRenamed("id", "doc_id")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece's ids."""
    packed = pack_documents(spark, read_table(spark, source_dir, "documents"), source_dir)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
