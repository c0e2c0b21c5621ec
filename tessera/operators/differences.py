"""Differences between two tables in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of `columns` that the two tables hold a different number of times, with both numbers.

    Text is compared exactly, and NULLs are equal. First only 128 bits of hash
    per row are counted; just the rows whose hash is held a different number
    of times are then grouped on their values.
    """
    names = {"rows_before": before, "rows_after": after}
    hashes = [F.xxhash64(*columns).alias("_h1"), F.xxhash64(F.lit("second"), *reversed(columns), *[F.col(c).isNull() for c in columns]).alias("_h2")]
    one = lambda own: [F.lit(int(own == n)).alias(n) for n in names]
    hashed = [df.select(*columns, *hashes, *one(n)) for n, df in names.items()]
    rows = hashed[0].unionByName(hashed[1])
    totals = [F.sum(n).alias(n) for n in names]
    changed = rows.groupBy("_h1", "_h2").agg(*totals).filter("rows_before <> rows_after").select("_h1", "_h2")
    return rows.join(changed, ["_h1", "_h2"], "left_semi").groupBy(*columns).agg(*totals).filter("rows_before <> rows_after")
