"""Lines that many sites share: licences, notices and other boilerplate.

A sketch of the sites per line, merged by aggregation, estimates on how many
sites the line stands. Only lines near the threshold are counted exactly.
Copies of one text also spread its lines, so the texts and lines around a line
decide as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.sources.tables import read_table

SKETCH_BITS = 12
SPACE = " \t\r\v\f\u00a0\u3000"
MARGIN = 0.1  # six times the sketch's usual error


def widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """The distinct `line` values of lines (line long, site) that stand on at least `min_sites` sites."""
    spread = written(
        lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)),
        "spread",
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = (
        lines.join(near, "line").select("line", "site").distinct()
        .groupBy("line").count().where(F.col("count") >= min_sites).select("line")
    )
    return written(spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").union(exact), "widespread")


def lines_of(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place, size and hash, and the hashes of the lines before and after.

    At an end of the text the hash of all its lines takes the place of the missing one.
    """
    parts = F.transform(F.split("text", "\n"), lambda p, i: F.struct(i.alias("at"), F.length(p).alias("size"), F.xxhash64(F.btrim(F.lower(p), F.lit(SPACE))).alias("line"), (F.btrim(p, F.lit(SPACE)) != "").alias("full")))
    more = F.greatest(F.size("parts") - 1, F.lit(0))
    hashes, whole = F.col("parts")["line"], F.array(F.xxhash64(F.col("parts")["line"]))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("hash"), F.length("text").alias("chars"), F.coalesce("source", F.lit("")).alias("site"), F.filter(parts, lambda p: p["full"]).alias("parts"))
        .select("doc_id", "hash", "chars", "site", F.explode(F.arrays_zip("parts", F.concat(whole, F.slice(hashes, 1, more)).alias("before"), F.concat(F.slice(hashes, 2, more), whole).alias("after"))).alias("l"))
        .select("doc_id", "hash", "chars", "site", "l.parts.at", "l.parts.size", "l.parts.line", "l.before", "l.after")
        .where("line is not null")
    )


def boilerplate_lines(shared: DataFrame, min_sites: int) -> DataFrame:
    """Those of the widespread lines that copies of a text alone don't explain.

    Either `min_sites` sites have the line in texts that are for the most part
    their own, or the lines around it are as a rule different ones.
    """
    counts = shared.groupBy("line").agg(
        F.count_distinct(F.when(F.col("own"), F.col("site"))).alias("sites"),
        F.count_distinct("before").alias("before"), F.count_distinct("after").alias("after"), F.count(F.lit(1)).alias("n"),
    )
    differ = F.least("before", "after")
    return counts.where((F.col("sites") >= min_sites) | (differ >= min_sites) & (2 * differ >= F.col("n"))).select("line")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove lines that stand on `min_sites` different sources or more.

    docs: doc_id, text, source and any other columns. Returns all of them,
    with the remaining lines as `text`, and `n_removed`. Lines are compared
    without case and outer white space; blank ones stay. Lines that are
    widespread only because a text has many copies stay, for a later step to
    find; all others go from every document. Null texts stay null, and null
    sources count as one site. Repeated rows are treated alike.
    """
    lines = written(lines_of(docs), "lines")
    shared = written(
        lines.join(widespread(lines.select("line", "site"), min_sites), "line")
        .groupBy("doc_id", "hash", "chars", "site").agg(F.collect_set(F.struct("at", "size", "line", "before", "after")).alias("found"))
        .withColumn("own", 2 * F.aggregate("found", F.lit(0), lambda s, r: s + r["size"]) <= F.col("chars"))
        .select("doc_id", "hash", "site", "own", F.inline("found")),
        "shared",
    )
    found = (
        shared.join(written(boilerplate_lines(shared, min_sites), "boilerplate"), "line")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("hash").alias("_hash")).agg(F.collect_set("at").alias("_at"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_own") == F.col("_hash"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_at", i)), "\n")
    joined = docs.withColumn("_own", F.xxhash64("text")).join(found, same, "left")
    columns = [F.when(F.col("_at").isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else c for c in docs.columns]
    return joined.select(*columns, F.when(F.col("_at").isNull(), 0).otherwise(F.size("_at")).alias("n_removed"))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that many sources share."""
    return remove_boilerplate(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without boilerplate lines, and with n_chars counted anew; all columns stay."""
    cleaned = remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
