"""Benchmark passages in documents, found by winnowing.

Of the hashes of every five consecutive words, winnowing keeps the smallest
in each window of six. Two texts that share ten words in a row therefore keep
a common hash. Documents and benchmark items meet on these fingerprints, and
where they meet, the shared words are compared and extended to whole runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import may_hold, presence, written
from tessera.llm.words import hashed_words, shingles, word_bytes
from tessera.sources.tables import read_table

SPAN = 10  # words in a row that count as a leak
GRAM = 5
WINDOW = SPAN - GRAM + 1
# ASCII characters that separate words: all but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def winnow(grams: np.ndarray) -> np.ndarray:
    """The distinct smallest hashes of every window of consecutive hashes."""
    if len(grams) <= WINDOW:
        return grams.min(keepdims=True) if len(grams) else grams
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, WINDOW).min(axis=1))


def fingerprints(hashes: np.ndarray, short: list[int]) -> np.ndarray:
    """What a document keeps: winnowed hashes, and every run as long as one of the short items."""
    return np.unique(np.concatenate([winnow(shingles(hashes, GRAM)), *[whole_item(hashes, n) for n in short]]))


def whole_item(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of runs of n words for items of n < SPAN words, apart from those of winnowing."""
    return ~shingles(hashes, n)


def item_fingerprints(items: DataFrame) -> DataFrame:
    """fingerprint, n_words and the row of `items` (_item, text), for each fingerprint of an item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside = word_bytes(SEPARATORS)
        for batch in batches:
            for first, ends, hashes in hashed_words(batch.column("text"), inside):
                found = []
                for i in range(len(ends) - 1):
                    own = hashes[ends[i] : ends[i + 1]]
                    if len(own):
                        found.append((first + i, len(own), winnow(shingles(own, GRAM)) if len(own) >= SPAN else whole_item(own, len(own))))
                at = np.repeat([f[0] for f in found], [len(f[2]) for f in found]).astype(np.int64)
                size = np.repeat([f[1] for f in found], [len(f[2]) for f in found]).astype(np.int64)
                prints = np.concatenate([f[2] for f in found] or [np.empty(0, np.uint64)])
                yield pa.RecordBatch.from_arrays([batch.column("_item").take(pa.array(at)), pa.array(size), pa.array(prints.view(np.int64))], ["_item", "n_words", "fingerprint"])

    return items.select("_item", "text").mapInArrow(run, "_item long, n_words long, fingerprint long")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: id, n_words, n_hit and the item_ids found in it.

    documents: id (of any type), text. benchmark: item_id, text. A hit word
    lies in ten consecutive words of an item, or in all words of an item with
    fewer. Words are runs of digits, letters and non-ASCII characters, with
    A-Z lower-cased. Null texts have no words; items with the same id count
    once, and those without an id only mark words. Repeated documents stay.
    """
    items = written(benchmark.select("item_id", "text").withColumn("_item", F.monotonically_increasing_id()), "items")
    prints = item_fingerprints(items)
    sent = documents.sparkSession.sparkContext.broadcast(presence(prints, "fingerprint"))
    short = sorted(r.n_words for r in prints.where(F.col("n_words") < SPAN).select("n_words").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, bits = word_bytes(SEPARATORS), sent.value
        for batch in batches:
            counts, kept = np.zeros(batch.num_rows, dtype=np.int64), [[]] * batch.num_rows
            for first, ends, hashes in hashed_words(batch.column("text"), inside):
                counts[first : first + len(ends) - 1] = np.diff(ends)
                for i in range(len(ends) - 1):
                    own = fingerprints(hashes[ends[i] : ends[i + 1]], short)
                    own = own[may_hold(bits, own)]
                    if len(own):
                        kept[first + i] = own.view(np.int64)
            texts = pa.array([t.as_py() if len(k) else None for t, k in zip(batch.column("text"), kept, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts), texts, pa.array(kept, pa.list_(pa.int64()))], ["id", "n_words", "text", "prints"])

    kind = documents.schema["id"].dataType.simpleString()
    scanned = documents.select("id", "text").mapInArrow(scan, f"id {kind}, n_words long, text string, prints array<long>")
    rows = written(scanned.withColumn("_row", F.monotonically_increasing_id()), "scanned")
    met = (
        rows.select("_row", F.explode("prints").alias("fingerprint"))
        .join(prints.select("fingerprint", "_item"), "fingerprint").select("_row", "_item").distinct()
        .join(items, "_item")
        .groupBy("_row").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, found = [], []
            for text, items in zip(batch.column("text"), batch.column("items"), strict=True):
                n, ids = shared_words(text.as_py(), [(i["item_id"], i["text"]) for i in items.as_py()])
                hits.append(n)
                found.append(ids)
            yield pa.RecordBatch.from_arrays([batch.column("_row"), pa.array(hits, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["_row", "n_hit", "item_ids"])

    hits = rows.where(F.size("prints") > 0).select("_row", "text").join(met, "_row").mapInArrow(extend, "_row long, n_hit long, item_ids array<long>")
    return rows.select("_row", "id", "n_words").join(hits, "_row", "left").select(
        "id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
    )


def shared_words(text: str, items: list[tuple[int | None, str]]) -> tuple[int, list[int]]:
    """How many words of `text` lie in windows of the items, and the ids of items with such windows."""
    windows: dict[int, dict[bytes, set]] = {}
    for item_id, item in items:
        own = words_of(item)
        n = min(SPAN, len(own))
        for i in range(len(own) - n + 1):
            windows.setdefault(n, {}).setdefault(b" ".join(own[i : i + n]), set()).add(item_id)
    words, ids = words_of(text), set()
    hit = np.zeros(len(words) + 1, dtype=np.int64)
    for n, known in windows.items():
        for i in range(len(words) - n + 1):
            if (found := known.get(b" ".join(words[i : i + n]))) is not None:
                hit[i] += 1
                hit[i + n] -= 1
                ids |= found
    return int((np.cumsum(hit) > 0).sum()), sorted(i for i in ids if i is not None)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    documents = read_table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = find_leaks(documents, read_table(spark, source_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without benchmark passages, with all their columns.

    Rows that are alike in id and text share one fate.
    """
    key = F.struct(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("hash"))
    found = find_leaks(docs.select(key.alias("id"), "text"), read_table(spark, source_dir, "benchmark"))
    leaked = found.where("n_hit > 0").select("id.*").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("hash"))
    return docs.join(leaked, same, "left_anti")
