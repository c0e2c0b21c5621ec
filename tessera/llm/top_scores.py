"""Exact search for the highest inner products, with a pivot table to skip rows.

Inner products order rows as distances do once each row has one more
component that brings it to the length of the longest row. Distances to
pivots, computed once per row, then bound every query-row distance from below
by the triangle inequality. A block's rows are scored in the order of these
bounds until the next bound can't reach the query's worst kept score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.shared import written
from tessera.sources.tables import read_table

EXACT = 2.0**53
LONG = 2**63 - 1


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one array; missing last components count as 0."""
    if len(vectors) and all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.float64)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with the component that brings each to the longest row's length."""
    rest = np.maximum(longest - np.einsum("ij,ij->i", rows, rows), 0.0)
    return np.hstack([rows, np.sqrt(rest)[:, None]])


def to_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0.0))


def scores(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: exact, and cut to the range of a long."""
    if len(rows) and np.abs(rows).max() * np.abs(query).max() * rows.shape[1] >= EXACT:
        whole = [sum(int(a) * int(b) for a, b in zip(r, query, strict=True)) for r in rows]
        return np.array([max(-LONG, min(LONG, s)) for s in whole], dtype=np.int64)
    return (rows @ query).astype(np.int64)


def best_in_block(ids: np.ndarray, rows: np.ndarray, near: np.ndarray, query_id: int, query: np.ndarray, query_near: np.ndarray, longest: float, k: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's k best rows of a block, ties to smaller ids."""
    gap = np.abs(near - query_near).max(1)
    norm = float(query @ query)
    limit = (norm + longest - gap**2) / 2 + 1e-6 * (norm + longest) + 1.0
    kept_ids, kept = np.empty(0, np.int64), np.empty(0, np.int64)
    order, at, reach, waiting = np.empty(0, np.int64), 0, step, np.arange(len(ids))
    while at < len(order) or len(waiting):
        if at >= len(order):  # take only as much of the order as is needed
            split = np.argpartition(-limit[waiting], reach - 1) if reach < len(waiting) else np.arange(len(waiting))
            order, waiting, at, reach = waiting[split[:reach]], waiting[split[reach:]], 0, 4 * reach
            order = order[np.argsort(-limit[order], kind="stable")]
        if len(kept) == k and limit[order[at]] < kept[-1]:
            break
        part = order[at : at + step]
        at += len(part)
        part = part[ids[part] != query_id]
        kept_ids, kept = np.concatenate([kept_ids, ids[part]]), np.concatenate([kept, scores(rows[part], query)])
        top = np.lexsort((kept_ids, -kept))[:k]
        kept_ids, kept = kept_ids[top], kept[top]
    return kept_ids, kept


def top_scores(rows: DataFrame, is_query: str, k: int = 5, pivots: int = 16, block_rows: int = 8192) -> DataFrame:
    """Each query's k highest inner products among all rows but its own.

    rows: id long and vector array<double> of whole numbers. is_query: SQL
    condition on id. Returns query_id, rank, id, score; ties go to smaller
    ids, and a row whose id occurs twice can be returned twice. Rows with a
    null id or vector take no part. Vectors of different lengths are compared
    as if the shorter one went on with zeros; scores beyond a long are cut to
    its range.

    Rows and queries are dealt into blocks of about `block_rows`, and every
    pair of blocks is one small group, so that no task holds more than two.
    """
    spark = rows.sparkSession
    schema = "query_id long, rank int, id long, score long"
    rows = written(rows.where("id is not null and vector is not null").select("id", "vector"), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    size = rows.agg(F.count(F.lit(1)), F.max(norm), F.max(F.size("vector")), F.count_if(F.expr(is_query))).first()
    if not size[0] or not size[3]:
        return spark.createDataFrame([], schema)
    count, longest, width, asked = size[0], size[1], size[2], size[3]
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()
    marks = lifted(matrix(chosen["vector"], width), longest)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = matrix(batch.column("vector").to_pandas(), width)
            near = {"near": to_pivots(lifted(plain, longest), marks), "query_near": to_pivots(np.hstack([plain, np.zeros((len(plain), 1))]), marks)}
            arrays = [pa.array(list(v), pa.list_(pa.float64())) for v in near.values()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), *arrays], ["id", "vector", *near])

    table = rows.mapInArrow(measure, "id long, vector array<double>, near array<double>, query_near array<double>")
    row_blocks, query_blocks = -(-count // block_rows), -(-asked // block_rows)
    # Both sides' keys need one type: the same number as int and as long goes to different partitions.
    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit("block")), F.lit(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.select("id", "vector", "near", dealt(row_blocks).alias("row_block"), others(query_blocks).alias("query_block"))
    right = table.where(is_query).select("id", "vector", F.col("query_near").alias("near"), dealt(query_blocks).alias("query_block"), others(row_blocks).alias("row_block"))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(queries):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        ids, vectors, near = block["id"].to_numpy(), matrix(block["vector"], width), np.stack(block["near"].to_numpy())
        asked_for, asked_near = matrix(queries["vector"], width), np.stack(queries["near"].to_numpy())
        found = [
            (q, *best_in_block(ids, vectors, near, q, asked_for[i], asked_near[i], longest, k, 256))
            for i, q in enumerate(queries["id"].to_numpy())
        ]
        return pd.DataFrame({
            "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
            "id": np.concatenate([f[1] for f in found]),
            "score": np.concatenate([f[2] for f in found]),
        })

    pair = ("row_block", "query_block")
    found = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """id and floor(256 * x) of each component; vectors with null or non-finite components are left out."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), x.alias("vector"))


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner products."""
    found = top_scores(whole_vectors(read_table(spark, source_dir, "embeddings")), "id % 50 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
