"""Passages that several documents hold, removed from all but the first.

Texts are cut into lines, and lines after the ends of sentences. Short
sentences are taken together with those around them. Units that are equal but
for case and white space have the same digest; of each, the occurrence in the
document with the smallest id stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.sources.tables import read_table

# Scripts without spaces between words: Chinese and Japanese, with about two
# characters in a word, and Thai, Lao, Burmese and Khmer, with about four.
# Thai and Lao put a space where a sentence ends.
WORD = re.compile(
    r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{1,2}|[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]{1,4}"
    r"|[^\s\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]+"
)
END = re.compile(r"[.!?\n。！？｡।؟۔။។]+[^\S\n]*|(?<=[\u0e00-\u0eff])[^\S\n]+")
UNITS = "start int, end int, high long, low long, again boolean"
REMOVED = "array<struct<start:int,end:int,kept_in:bigint>>"


def n_words(text: str) -> int:
    return len(text.split()) if text.isascii() else len(WORD.findall(text))


def units(text: str, min_words: int) -> Iterator[tuple[int, int, int, bool]]:
    """Start, end, digest of 128 bits, and whether the text had it before, for units of enough words.

    From every sentence on, and up to every sentence, the fewest sentences
    with enough words are a unit. So units may overlap, but neither their
    starts nor their ends ever go back.
    """
    starts, ends, parts, sizes = [], [], [], []
    begin = 0
    for end in (*(m.end() for m in END.finditer(text)), len(text)):
        if words := text[begin:end].lower().split():
            starts.append(begin)
            ends.append(end)
            parts.append(" ".join(words))
            sizes.append(n_words(parts[-1]))
        begin = end
    seen: dict[int, int] = {}
    first = held = 0  # the sentence after the last one that began a unit, and the words from there on
    for last, size in enumerate(sizes):
        held += size
        begins = []
        while first <= last and held >= min_words:
            begins.append(first)
            held -= sizes[first]
            first += 1
        for i in begins or [first - 1] * (first > 0):
            digest = xxhash.xxh3_128_intdigest(" ".join(parts[i : last + 1]).encode("utf-8", "surrogatepass"))
            yield starts[i], ends[last], digest, starts[i] >= seen.setdefault(digest, ends[last])


def unit_rows(documents: DataFrame, min_words: int) -> DataFrame:
    """doc_id, hash of the text and UNITS, one row per unit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top in range(0, batch.num_rows, 500):
                part = batch.slice(top, 500)
                found = [(i, *u) for i, t in enumerate(part.column("text")) for u in units(t.as_py() or "", min_words)]
                if not found:
                    continue
                at, start, end, digest, again = zip(*found, strict=True)
                halves = np.frombuffer(b"".join(d.to_bytes(16, "little") for d in digest), dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(at)) for c in ("doc_id", "hash")), pa.array(start, pa.int32()), pa.array(end, pa.int32()), pa.array(halves[:, 1]), pa.array(halves[:, 0]), pa.array(again)],
                    ["doc_id", "hash", *[c.split()[0] for c in UNITS.split(", ")]],
                )

    return documents.select("doc_id", F.xxhash64("text").alias("hash"), "text").mapInArrow(run, f"doc_id long, hash long, {UNITS}")


def long_runs(text: str, removed: list[dict], min_run: int) -> list[dict]:
    """The passages of `removed`, in order and without overlap, that stand in a row of at least `min_run` words."""
    runs, done = [], 0
    for s in removed:
        if s["end"] <= done:
            continue
        part = s | {"start": max(s["start"], done)}
        if runs and not text[done : part["start"]].strip():
            runs[-1].append(part)
        else:
            runs.append([part])
        done = s["end"]
    return [s for run in runs if n_words(text[run[0]["start"] : run[-1]["end"]]) >= min_run for s in run]


def remove_repeats(docs: DataFrame, min_words: int = 5, min_run: int = 5) -> DataFrame:
    """Remove passages that stand earlier in the text or in a document with a smaller id.

    docs: doc_id long, text and any other columns. Returns all of them, with
    what remains as `text`, and `removed`: start and end of each removed
    passage in the original text (code points, end exclusive), and the first
    document that holds it. Sentences are compared in units of at least
    `min_words` words, and repeated ones go where at least `min_run` words in a
    row are repeated, so that common phrases stay. Null
    texts stay null; rows without an id come last in rank, and rows that
    share an id keep what they have in common.
    """
    last = F.lit(2**63 - 1)
    rows = written(unit_rows(docs.withColumn("doc_id", F.coalesce("doc_id", last)), min_words), "units")
    first = written(
        rows.groupBy("high", "low").agg(F.min("doc_id").alias("kept_in"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated"
    )
    found = (
        rows.join(first, ["high", "low"]).where("again or doc_id > kept_in")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("hash").alias("_hash"))
        .agg(F.array_sort(F.collect_set(F.struct("start", "end", "kept_in"))).alias("_removed"))
    )
    same = (F.coalesce("doc_id", last) == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))
    joined = docs.join(found, same, "left")
    others = F.struct(*[c for c in docs.columns if c != "text"])
    packed = joined.select(others.alias("row"), "text", F.coalesce("_removed", F.array().cast(REMOVED)).alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = [], []
            for text, removed in zip(batch.column("text"), batch.column("removed"), strict=True):
                whole = text.as_py()
                if spans := long_runs(whole or "", removed.as_py(), min_run):
                    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), len(whole)]
                    whole = "".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts.append(whole)
                gone.append(spans)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), pa.array(gone, batch.schema.field("removed").type)], ["row", "text", "removed"])

    kept = packed.mapInArrow(cut, f"row {packed.schema['row'].dataType.simpleString()}, text string, removed {REMOVED}")
    return kept.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], "removed")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of 20 words or more that an earlier one holds."""
    found = remove_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"), min_run=20)
    return found.withColumn("n_removed", F.size("removed"))
