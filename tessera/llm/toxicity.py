"""Toxicity scores: boosted trees over dense text features, calibrated.

The labels first give a lexicon: words, and beginnings of words, that mark
toxic documents. Trees then see how dense the lexicon is in a text, how close
its words stand to a second person, and how the text uses capitals,
punctuation and disguised letters. Isotonic regression on labelled rows that
the trees have not seen turns their margin into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.sources.tables import read_table

WORD = re.compile(r"\w+")
SECOND_PERSON = frozenset("you your youre yourself u ur tu te toi ton vous votre du dich dir dein sie ihr usted ti tus".split())
# Characters that stand for letters in disguised words, and those letters.
PLAIN = str.maketrans("013457@$!", "oieastasi")
DISGUISED = re.compile(r"[^\W\d_]+[0-9@$!]+[^\W\d_][\w@$!]*")
CAPITALS = bytes(range(65, 91))
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
STEM = 5
NEAR = re.compile("y[^y]{0,4}s|s[^s]{0,4}y")
FEATURES = (
    "words", "strong_count", "strong_density", "weak_count", "weak_density", "stem_count", "stem_density",
    "disguised_count", "near_second_person", "second_person_density", "capitals", "punctuation", "exclamations", "obfuscated",
)


def learn_lexicon(labelled: DataFrame, size: int = 400) -> dict[str, list[str]]:
    """Words and word beginnings that mark toxic texts, at most `size` of each kind.

    labelled: text, label. strong: at least twenty times as common in toxic
    texts; weak: at least four times; stem: beginnings of words, as strong.
    A term must occur in three toxic texts or more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having: dict[bool, Counter] = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label"), strict=True):
                words = set(WORD.findall(text.as_py().lower()))
                having[label.as_py() == 1].update(words | {f"{w[:STEM]}*" for w in words if len(w) > STEM})
        for toxic, terms in having.items():
            yield pa.RecordBatch.from_arrays([pa.array(terms.keys(), pa.string()), pa.array([toxic] * len(terms), pa.bool_()), pa.array(terms.values(), pa.int64())], ["term", "toxic", "n"])

    total = labelled.agg(F.sum("label"), F.count(F.lit(1))).first()
    toxic, rest = total[0] or 0, total[1] - (total[0] or 0)
    in_kind = lambda toxic: F.sum(F.when(F.col("toxic") == toxic, F.col("n")).otherwise(0))
    counted = (
        labelled.select("text", "label").mapInArrow(count, "term string, toxic boolean, n long")
        .groupBy("term").agg(in_kind(True).alias("t"), in_kind(False).alias("f")).where("t >= 3")
        .withColumn("ratio", (F.col("t") + 0.1) / (toxic + 1) / ((F.col("f") + 0.1) / (rest + 1)))
    )
    best = written(counted.where("ratio >= 4"), "terms")
    pick = lambda where: [r.term for r in best.where(where).orderBy(F.desc(F.col("t") * F.log("ratio")), "term").limit(size).collect()]
    return {
        "strong": pick("term not like '%*' and ratio >= 20"),
        "weak": pick("term not like '%*' and ratio < 20"),
        "stem": [t[:-1] for t in pick("term like '%*' and ratio >= 20")],
    }


class Marks(dict):
    """One letter per word: strong, you, weak, stem, or none of them."""

    def __init__(self, lexicon: dict[str, list[str]]):
        super().__init__()
        self.stems = frozenset(lexicon["stem"])
        self.known = dict.fromkeys(lexicon["weak"], "w") | dict.fromkeys(SECOND_PERSON, "y") | dict.fromkeys(lexicon["strong"], "s")

    def __missing__(self, word: str) -> str:
        if len(self) > 200_000:
            self.clear()
        self[word] = mark = self.known.get(word) or ("t" if word[:STEM] in self.stems else "-")
        return mark


def features_of(text: str, marks: Marks) -> tuple[float, ...]:
    """The values of FEATURES for one whole text."""
    lower, raw = text.lower(), text.encode("utf-8", "surrogatepass")
    line = "".join(map(marks.__getitem__, WORD.findall(lower)))
    words, size = max(1, len(line)), max(1, len(raw))
    disguised = DISGUISED.findall(lower)
    strong, weak, stem, second = (line.count(c) for c in "swty")
    return (
        float(len(line)), float(strong), strong / words, float(weak), weak / words, float(stem), stem / words,
        float(sum(marks[w.translate(PLAIN)] == "s" for w in disguised)), float(len(NEAR.findall(line))) if strong and second else 0.0, second / words,
        1 - len(raw.translate(None, CAPITALS)) / size, 1 - len(raw.translate(None, PUNCTUATION)) / size, text.count("!") / size, len(disguised) / words,
    )


def with_features(texts: DataFrame, lexicon: dict[str, list[str]]) -> DataFrame:
    """Replace `text` by FEATURES, all doubles, of the whole text; a null text counts as empty."""
    kept = [c for c in texts.columns if c != "text"]
    kinds = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = Marks(lexicon)
        for batch in batches:
            rows = [features_of(t.as_py() or "", marks) for t in batch.column("text")]
            values = [pa.array(v, pa.float64()) for v in zip(*rows, strict=True)] or [pa.array([], pa.float64())] * len(FEATURES)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *values], [*kept, *FEATURES])

    return texts.select(*kept, "text").mapInArrow(run, f"{kinds}, {', '.join(f'{f} double' for f in FEATURES)}")


class ToxicityModel:
    """Lexicon, trees and calibration, learned from labelled texts."""

    def __init__(self, lexicon: dict[str, list[str]], trees, calibration, constant: float | None = None):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    @staticmethod
    def margins(trees, features: DataFrame) -> DataFrame:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(features)
        return trees.transform(vectors).withColumn("_margin", vector_to_array("rawPrediction")[1])

    def score(self, texts: DataFrame) -> DataFrame:
        """`score` from 0 to 1 in place of `text`, for every row; other columns stay as they are."""
        kept = [c for c in texts.columns if c != "text"]
        if self.constant is not None:
            return texts.select(*kept, F.lit(self.constant).alias("score"))
        features = with_features(texts.select(F.struct(*kept).alias("_row"), "text"), self.lexicon)
        scored = self.calibration.transform(self.margins(self.trees, features))
        return scored.select(*[F.col("_row")[c].alias(c) for c in kept], F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_score"))).alias("score"))


def fit(labelled: DataFrame, max_rows: int = 20_000, rounds: int = 12, depth: int = 3) -> ToxicityModel:
    """Learn from `labelled` (id, text, label 0 or 1), of which at most about `max_rows` are used.

    Rows are drawn by a hash of their id, so the same rows give the same
    model. A third is kept for the calibration. Without labels of both
    kinds, every text gets the labels' mean, or 0 if there are none.
    """
    usable = labelled.where("label in (0, 1)")
    rows = usable.count()
    if rows > max_rows:
        usable = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * max_rows / rows))
    usable = written(usable.select("id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label")), "labelled")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(3))
    kinds = {(r.p, r.label) for r in usable.groupBy((part == 0).alias("p"), "label").count().collect()}
    if len(kinds) < 4:
        mean = usable.agg(F.avg("label")).first()[0] or 0.0
        return ToxicityModel({"strong": [], "weak": [], "stem": []}, None, None, mean)
    lexicon = learn_lexicon(usable.where(part != 0))
    features = written(with_features(usable, lexicon).withColumn("_held", part == 0), "features")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")
    trees = GBTClassifier(
        featuresCol="_features", labelCol="label",
        maxIter=rounds, maxDepth=depth, maxBins=32, stepSize=0.3, seed=1,
    ).fit(vectors.transform(features.where("not _held").coalesce(4)))
    binned = (
        ToxicityModel.margins(trees, features.where("_held"))
        .groupBy(F.round("_margin", 2).alias("_margin")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("_weight"))
    )
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="label", weightCol="_weight", predictionCol="_score").fit(binned.coalesce(1))
    return ToxicityModel(lexicon, trees, calibration)


def held_out(doc_id: Column) -> Column:
    """Rows kept away from training: a quarter of all, by their id's checksum."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 4 == 2, F.lit(False))


def fit_on_labels(spark: SparkSession, documents: DataFrame, source_dir: str) -> ToxicityModel:
    """The model from the labels of `documents` outside the held-out quarter."""
    labels = read_table(spark, source_dir, "labels").where("toxic is not null").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    known = documents.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text")
    return fit(known.join(labels, "id"))


def document_toxicity(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; `predicted` is 1 from `threshold` on."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = fit_on_labels(spark, documents, source_dir).score(documents)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity is below `threshold`, with all their columns."""
    model = fit_on_labels(spark, docs, source_dir)
    row = F.struct(*docs.columns).alias("_row")
    return model.score(docs.select(row, "text")).where(F.col("score") < threshold).select("_row.*")
