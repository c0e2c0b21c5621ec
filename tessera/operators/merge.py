"""Insert-only merges of batch rows into published dimensions.

Batches are applied in order and members never change, so a key absent
from the published dimension joins it in the first batch that carries it,
with that batch's reduced attribute. That is computed for all batches at
once: reduce per (key, batch), drop keys already published (anti join),
keep each key's earliest batch (`min_by` on the batch order). New
surrogate keys continue above the published maximum and ascend with the
batch order, so every key exceeds all keys present before its batch.

For customers, a batch that brings two identities for one new contact
number is a conflict; the earliest such batch is reported so a load can
publish the batches before it and stop there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dimensions import CUSTOMER, Dimension, members
from tessera.operators.keys import assign_dense_keys

BATCH = "batch_order"


def next_key(df: DataFrame, key: str) -> int:
    """One above the largest key present (1 for an empty table)."""
    top = df.agg(F.max(key)).first()[0]
    return int(top or 0) + 1


def unseen_members(dim: Dimension, published: DataFrame, rows: DataFrame) -> DataFrame:
    """Members not yet published, each from its first batch, with that batch.

    The published dimension is first reduced to the keys the batches carry
    (a semi join, which leaves the dimension in place while the batch keys are
    few enough to broadcast); the anti join then runs against that small set.
    """
    per_batch = members(dim, rows, [BATCH])
    nk = list(dim.natural_key)
    batch_keys = per_batch.select(*nk).distinct()
    known = published.select(*nk).join(batch_keys, nk, "left_semi")
    unseen = per_batch.join(known, nk, "left_anti")
    if dim.reduce_min:
        return unseen.groupBy(*dim.natural_key).agg(
            F.min(BATCH).alias(BATCH),
            *[F.min_by(a, F.col(BATCH)).alias(a) for a in dim.attributes],
        )
    first = unseen.groupBy(*dim.natural_key).agg(F.min(BATCH).alias("_first"))
    return (
        unseen.join(first, list(dim.natural_key))
        .filter(F.col(BATCH) == F.col("_first"))
        .drop("_first")
    )


def first_conflict_batch(dim: Dimension, unseen: DataFrame) -> int | None:
    """The earliest batch adding two identities under one new key, if any."""
    if dim is not CUSTOMER:
        return None
    dup = unseen.groupBy(*dim.natural_key, BATCH).count().filter("count > 1")
    row = dup.agg(F.min(BATCH)).first()
    return None if row[0] is None else int(row[0])


def keyed_new_members(dim: Dimension, unseen: DataFrame, start: int) -> DataFrame:
    """Surrogate keys from `start`, ascending with the batch order."""
    keyed = assign_dense_keys(unseen, dim.key, start, group_by=BATCH)
    return keyed.select(*dim.columns, BATCH)
