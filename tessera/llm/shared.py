"""Helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import written as written

FILTER_BITS = 24


def attach(rows: DataFrame, lookup: DataFrame, key: str, spread: Column, size: str, total: int) -> DataFrame:
    """Left join of `rows` to `lookup` on `key` when a few keys hold many rows.

    `lookup` has one row per key, with its number of rows in `size`; `total`
    is the number of all rows. Keys with over a thousandth of the rows, of
    which there can't be more than a thousand, are broadcast. Their rows then
    go through the shuffle under a key of their own, made from `spread`, so
    that no task gets them together.
    """
    values = [c for c in lookup.columns if c != key]
    hot = lookup.where(F.col(size) * 1000 > total).select(
        F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot")
    )
    cold = lookup.where(F.col(size) * 1000 <= total).select(
        F.col(key).cast("string").alias("_cold_key"), F.struct(*values).alias("_cold")
    )
    own = F.concat(F.lit("own row "), F.coalesce(spread.cast("string"), F.lit("")))
    seen = (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left")
        .withColumn("_at", F.when(F.col("_hot").isNull() & F.col(key).isNotNull(), F.col(key).cast("string")).otherwise(own))
        .join(cold, F.col("_at") == F.col("_cold_key"), "left")
    )
    found = F.coalesce("_hot", "_cold")
    return seen.select(*rows.columns, *[found[c].alias(c) for c in values])


def presence(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each value that the low bits of a long column take, to pass over keys that can't occur.

    Two megabytes, whatever the number of keys: more keys only let more of
    the others through.
    """
    bits = np.zeros((256, 1 << FILTER_BITS >> 11), dtype=np.uint8)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(bits.shape, dtype=np.uint8)
        for batch in batches:
            at = batch.column("low").to_numpy()
            np.bitwise_or.at(own.reshape(-1), at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        used = np.flatnonzero(own.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([own[i].tobytes() for i in used], pa.binary())], ["part", "bits"])

    low = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    parts = keys.select(low.alias("low")).distinct().repartition(4, F.shiftright("low", FILTER_BITS - 8)).mapInArrow(gather, "part long, bits binary")
    for part, own in parts.collect():
        bits[part] |= np.frombuffer(own, dtype=np.uint8)
    return bits.reshape(-1)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys (unsigned, as in `presence`) may have been among the gathered ones."""
    low = (keys & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    return (bits[low >> 3] >> (low & 7).astype(np.uint8) & 1).astype(bool)
