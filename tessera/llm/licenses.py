"""License notices in texts, found by votes of short runs of words on diagonals.

Every three words of a text are looked up among those of known notices. Where
a notice begins in the text follows from each hit: its place in the text less
its place in the notice. Hits that agree on that diagonal vote for one copy.
Words left out or put in shift the rest of a copy to a neighbouring diagonal,
so neighbours are merged before it is checked how much of the notice is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.license_texts import NOTICES, PHRASES
from tessera.llm.shared import may_hold, presence, written
from tessera.llm.words import hashed_words, shingles, word_bytes
from tessera.sources.tables import read_table

WORDS = 3  # in a run
APART = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
SHIFT = 12  # words that may be missing or added before the rest of a copy
WHOLE = 12  # words up to which a notice must be there word for word
SHARE = 0.75  # of a longer notice's words


def template_runs(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """run (hash), template (place in the list), label, at (first word) and n_words for each run of words of (label, text)."""
    rows = []
    found = hashed_words(pa.array([text for _, text in texts]), word_bytes(APART))
    for first, ends, hashes in found:
        for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True), first):
            if end - start < WORDS:
                raise ValueError(f"a notice needs {WORDS} words at least: {texts[i][1]!r}")
            runs = shingles(hashes[start:end], WORDS).view(np.int64).tolist()
            rows += [(run, i, texts[i][0], at, end - start) for at, run in enumerate(runs)]
    return spark.createDataFrame(rows, "run long, template int, label string, at int, n_words int")


def numbered_runs(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """A row for each document (row, id, n_words) and for each run of its words that a template may hold (row, word, run)."""
    bits = documents.sparkSession.sparkContext.broadcast(presence(templates, "run"))
    inside = word_bytes(APART)
    kind = documents.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, ends, hashes in hashed_words(batch.column("text"), inside):
                runs = shingles(hashes, WORDS)
                at = np.flatnonzero(may_hold(bits.value, runs))
                own = np.searchsorted(ends, at, "right") - 1
                within = at + WORDS <= ends[own + 1]
                at, own = at[within], own[within]
                n = len(ends) - 1
                ids = batch.column("id").slice(first, n)
                yield table(row + np.arange(n), ids, pa.array(np.diff(ends)), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()))
                none = len(at)
                yield table(row + own, pa.nulls(none, ids.type), pa.nulls(none, pa.int64()), pa.array(at - ends[own]), pa.array(runs[at].view(np.int64)))
                row += n

    def table(row: np.ndarray, *columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(row), *columns], ["row", "id", "n_words", "word", "run"])

    return written(documents.select("id", "text").mapInArrow(run, f"row long, id {kind}, n_words long, word long, run long"), "runs")


def notices_in(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """row, template, label, start and share of every copy of a notice.

    Short ones are there word for word, on one diagonal. Of longer ones so much
    that at least SHARE of their words are found, in any part, within a
    band of diagonals SHIFT wide; bands overlap, so each such group lies in one.
    Of several that begin about there, such as versions of a notice, the one found best counts.
    """
    hits = runs.where("run is not null").select("row", "word", "run").join(F.broadcast(templates), "run").withColumn("diagonal", F.col("word") - F.col("at"))
    of_copy = ["row", "template", "label", "n_words"]
    exact = (
        hits.where(F.col("n_words") <= WHOLE).groupBy(*of_copy, "diagonal").agg(F.count(F.lit(1)).alias("runs"))
        .where(F.col("runs") == F.col("n_words") - WORDS + 1).select("row", "template", "label", F.col("diagonal").alias("start"), F.lit(1.0).alias("share"))
    )
    band = F.floor(F.col("diagonal") / SHIFT)
    covered = lambda first: F.array_size(F.array_distinct(F.flatten(F.collect_set(F.sequence(F.col(first), F.col(first) + WORDS - 1)))))
    long = (
        hits.where(F.col("n_words") > WHOLE).withColumn("band", F.explode(F.array(band, band + 1))).groupBy(*of_copy, "band")
        .agg((F.least(covered("at"), covered("word")) / F.col("n_words")).alias("share"), F.min("word").alias("start"))
        .withColumn("best", F.max("share").over(Window.partitionBy("row", "band"))).where((F.col("share") >= SHARE) & (F.col("share") == F.col("best")))
        .groupBy("row", "template", "label", "start").agg(F.max("share").alias("share"))
    )
    return exact.unionByName(long)


def license_notices(documents: DataFrame, texts: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """Documents with their number of words, and the notices found in them.

    `documents` has id and text; `texts` lists (label, notice) of three words or more. Words are
    runs of letters and digits, A-Z lower-cased; all characters beyond ASCII
    count as letters. The first table has row, id and n_words for each
    document, the second row, template (place in the list), label, start (word
    from 0) and share (of the notice's words). A null text has no words. Repeated
    rows and null ids stay apart by their row. Other columns are ignored. No rows give two empty tables.
    """
    templates = template_runs(documents.sparkSession, texts)
    runs = numbered_runs(documents, templates)
    return runs.where("n_words is not null").select("row", "id", "n_words"), notices_in(runs, templates)


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licenses that every document names.

    n_base, first_word, last_word and base_labels tell of the short phrases alone,
    labels and score (the largest share found of any notice) of all notices.
    """
    documents = read_table(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    own, found = license_notices(documents, PHRASES + NOTICES)
    base = F.when(F.col("template") < len(PHRASES), F.col("start"))
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    per_row = found.groupBy("row").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        listed(F.when(base.isNotNull(), F.col("label"))).alias("base_labels"), listed(F.col("label")).alias("labels"), F.max("share").alias("score"),
    )
    return own.join(per_row, "row", "left").fillna(0, ["n_base", "score"]).fillna("", ["base_labels", "labels"]).withColumnRenamed("id", "doc_id").drop("row")
