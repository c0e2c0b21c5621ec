"""Dense surrogate keys assigned in parallel.

A global `row_number()` sends every row to one task, and
`monotonically_increasing_id()` is sparse. Instead the input is written to
Parquet files in the shared checkpoint folder, each row takes its file and
its position inside the file, and a running sum over the rows per file (one
row per file, so its size is bounded by the partition count) turns that into
a dense number. Rerunning a lost task reads the same files and gives the same
keys, however they are split among tasks.

When keys must grow with a group order (new members of later batches above
those of earlier ones), every partition is sorted on the group before the
input is fixed by a checkpoint, and the running sum runs over (group,
partition) counts; a hot group stays spread over all the partitions it
already occupies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import written

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1
# Offsets tables up to this many rows (one per group and input partition) are broadcast.
_BROADCAST_OFFSETS_MAX = 200_000


def assign_dense_keys(
    df: DataFrame,
    key_name: str,
    start: int = 1,
    group_by: str | None = None,
    stable: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Add `key_name` numbering the rows start, start+1, ... once each.

    With `group_by` (an orderable column, such as a batch number), all keys
    of a smaller group value come before those of a larger one. Each
    partition is sorted on it before the input is fixed, so a group's rows
    sit together inside every partition, and the offsets are counted per
    (group, partition); no shuffle of the data is needed. `stable=True`
    declares that the input already replays with the same partitions (it
    is itself a checkpoint), `stored=True` that it is all rows of Parquet
    files (see `written`); both are only valid without `group_by`.
    """
    if group_by is not None:
        df = df.sortWithinPartitions(group_by).checkpoint(eager=True)
    elif not stable and not stored:
        df, stored = written(df, "numbered"), True
    if stored:
        tagged = df.withColumns({"_pid": F.col("_metadata.file_path"), "_idx": F.col("_metadata.row_index")})
    else:
        mid = F.monotonically_increasing_id()
        tagged = df.withColumn("_mid", mid).withColumns(
            {"_pid": F.shiftright("_mid", _ROW_BITS), "_idx": F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))}
        )
    part = ["_pid"] if group_by is None else [group_by, "_pid"]
    counts = tagged.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    )
    earlier = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *part, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    if group_by is not None:
        offsets = offsets.checkpoint(eager=True)
        size = offsets.count()
    else:
        size = len(df.inputFiles()) if stored else df.rdd.getNumPartitions()
    if size <= _BROADCAST_OFFSETS_MAX:
        offsets = F.broadcast(offsets)
    keyed = tagged.join(offsets, part, "inner").withColumn(
        key_name,
        (F.lit(int(start)) + F.col("_before") + F.col("_idx") - F.col("_first")).cast("long"),
    )
    return keyed.drop("_mid", "_pid", "_idx", "_before", "_first")
