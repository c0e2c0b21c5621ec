"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared import written


def hang_on_least(links: DataFrame) -> DataFrame:
    """Hang every node `a`, and its other neighbours `b`, on the smallest neighbour.

    Sorted rows pass as a stream, one group's smallest node is all that is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            if not len(a):
                continue
            if held is not None:
                a, b = np.append(held[0], a), np.append(held[1], b)
            start = np.append(True, a[1:] != a[:-1])
            least = b[np.maximum.accumulate(np.where(start, np.arange(len(a)), 0))]
            held = (a[-1], least[-1])
            node = np.where(b == least, a, b)
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(least)], ["a", "b"])

    ordered = links.repartition("a").sortWithinPartitions("a", "b")
    return ordered.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """node and label for every node of `links` (a long, b long): the smallest node it is connected with.

    Each round hangs nodes on their smallest neighbour and then on that one's
    own, until every node hangs on its component's smallest. Chains halve in
    each round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        hung = written(hang_on_least(edges).distinct(), "links")
        above = hung.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("above"))
        edges = hung.join(above, "b", "left").select("a", F.coalesce("above", "b").alias("b"))
        state = hung.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = hung.select(F.col("b").alias("node")).distinct()
    return hung.select(F.col("a").alias("node"), F.col("b").alias("label")).union(own.select("node", F.col("node").alias("label")))
