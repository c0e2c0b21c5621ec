"""Groups of values that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import stored


def shared_links(pairs: DataFrame, member: str, shared: str) -> DataFrame:
    """a and b for every `member` that holds a `shared` value with a smaller one: the smallest holder is b.

    So a value with a million holders gives a million links, not all pairs.
    """
    least = pairs.groupBy(shared).agg(F.min(member).alias("b"), F.max(member).alias("_most")).filter("b < _most")
    return pairs.join(least, shared).select(F.col(member).alias("a"), "b").filter("a > b").distinct()


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Tie each value's larger neighbours to the smallest of the value and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Tie each value and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").filter("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.union(least.select("a", F.col("_least").alias("b"))).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """member and group_key, the smallest member of its group, for all values in `links` (a, b; a > b).

    Both steps tie values to ever smaller ones until every value hangs on the
    smallest of its group, after a number of rounds that grows with the
    logarithm of the longest chain. Each round is written as a table, and
    both steps are joins on partly aggregated minima, so a value with very
    many links can be split over tasks.
    """
    before, links = None, stored(links, "links")
    while True:
        links = stored(_smaller_to_least(_larger_to_least(links)), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    heads = links.select(F.col("b").alias("member"), F.col("b").alias("group_key")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("group_key")).union(heads)
