"""Lines of redelivered files, each with the line of the file's first delivery.

A file counts as redelivered if one of the same name came at most seven days
before. The stream keeps a digest of every line for that long; older ones
leave the kept table with the next publication. Matches and kept lines are
published together under the batch's id, so a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.store import TableStore
from tessera.streaming.source import FILES_PER_TRIGGER, announcements, run_until_drained

WINDOW = "INTERVAL 7 DAYS"
RECENT, MATCHES = "recent_lines", "redelivered_lines"
LINE_FIELDS = {
    "line_id": T.LongType(), "file_name": T.StringType(), "line_no": T.IntegerType(), "received_at": T.TimestampNTZType(),
}
MATCH_FIELDS = {"first_received": T.TimestampNTZType(), "first_line_id": T.LongType(), "unchanged": T.BooleanType()}
RECENT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (LINE_FIELDS | {"digest": T.StringType()}).items()])
MATCHES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in (LINE_FIELDS | MATCH_FIELDS).items()])


def originals(deliveries: DataFrame) -> DataFrame:
    """Deliveries (file_name, received_at) that have an original, with its stamp as first_received."""
    earliest = F.expr(
        f"min(received_at) OVER (PARTITION BY file_name ORDER BY received_at RANGE BETWEEN {WINDOW} PRECEDING AND CURRENT ROW)"
    )
    return deliveries.distinct().withColumn("first_received", earliest).filter("first_received < received_at")


def match_lines(here: DataFrame, recent: DataFrame) -> DataFrame:
    """Each line of `here` whose delivery has an original among `recent`, with the original's line.

    Both have the columns of the kept table, and `recent` holds `here` too.
    """
    again = originals(recent.select("file_name", "received_at"))
    first = recent.groupBy("file_name", F.col("received_at").alias("first_received"), "line_no").agg(
        F.min(F.struct("line_id", "digest")).alias("first")
    )
    return (
        here.join(again, ["file_name", "received_at"])
        .join(first, ["file_name", "first_received", "line_no"], "left")
        .withColumn("first_line_id", F.col("first.line_id"))
        .withColumn("unchanged", F.col("first").isNotNull() & F.col("first.digest").eqNullSafe(F.col("digest")))
        .select(*MATCHES_SCHEMA.names)
    )


def match_batch(store: TableStore, lines: DataFrame, tag: str) -> None:
    if store.published_segment(MATCHES, tag) is not None:
        return
    digests = lines.select(*LINE_FIELDS, F.sha2("line", 256).alias("digest"))
    path = store.write_segment(RECENT, digests, name=tag)
    read = store.spark.read.schema(RECENT_SCHEMA).parquet
    here = read(path)
    earliest = here.agg(F.min("received_at").cast("string")).first()[0]
    in_time = F.col("received_at") >= F.expr(f"TIMESTAMP_NTZ'{earliest}' - {WINDOW}")
    kept = [p for p in store.current().tables.get(RECENT, []) if not read(p).filter(in_time).isEmpty()]
    recent = read(path, *kept).filter(in_time)
    store.publish(
        replace={RECENT: [*kept, path]},
        append={MATCHES: [store.write_segment(MATCHES, match_lines(here, recent), name=tag)]},
    )


def run_redelivery_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Follow every delivery announced by now; returns all matches so far, one row per redelivered line.

    Deliveries are announced in the order of received_at. A line without a
    counterpart in the original has no first_line_id and isn't unchanged.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        match_batch(store, batch, f"batch{batch_id:010d}")

    run_until_drained(announcements(spark, landing_dir, files_per_trigger), handle, checkpoint_location)
    return store.read(MATCHES, MATCHES_SCHEMA)
