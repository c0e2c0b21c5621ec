"""Running revenue per purchase day, closing days seven days behind the data.

The watermark in force for a delivery is the latest purchase day among the
valid rows of all deliveries received strictly earlier, minus seven days
(none for the first arrival). A row counts when its purchase day is on or
after that watermark and is dropped as late otherwise; dropped rows are
counted per day.

The stream keeps two small tables in its store: the latest purchase day per
arrival time seen so far (one row per arrival, bounded by the number of
deliveries) and per-day partial totals of each micro-batch. Both are
published together under the batch id, so a replayed batch adds nothing.
The same rule applied to all deliveries at once gives the batch answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import incremental as inc
from tessera.sources.store import TableStore
from tessera.streaming.source import FILES_PER_TRIGGER, announcements, run_until_drained

LATENESS_DAYS = 7
ARRIVALS = "arrival_max_purchase"
PARTS = "daily_revenue_parts"
ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampNTZType()), T.StructField("max_purchase", T.DateType())]
)
PARTS_SCHEMA = T.StructType(
    [
        T.StructField("purchase_date", T.DateType()),
        T.StructField("order_count", T.LongType()),
        T.StructField("total_revenue", T.DecimalType(20, 2)),
        T.StructField("dropped_rows", T.LongType()),
    ]
)


def arrival_maxima(valid: DataFrame) -> DataFrame:
    return valid.groupBy("received_at").agg(F.max("purchase_date").alias("max_purchase"))


def watermarks(arrivals: DataFrame) -> DataFrame:
    """(received_at, watermark) from the latest purchase day of earlier arrivals."""
    merged = arrivals.groupBy("received_at").agg(F.max("max_purchase").alias("max_purchase"))
    earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    return merged.select(
        "received_at",
        F.date_sub(F.max("max_purchase").over(earlier), LATENESS_DAYS).alias("watermark"),
    )


def since(seen: DataFrame, here: DataFrame) -> DataFrame:
    """The arrivals seen before, with all that are older than those in `here` as one row."""
    first = here.agg(F.min("received_at").cast("string")).first()[0]
    older = F.coalesce(F.col("received_at") < F.lit(first).cast("timestamp_ntz"), F.lit(False))
    before = seen.filter(older).agg(F.max("received_at").alias("received_at"), F.max("max_purchase").alias("max_purchase"))
    return before.filter("received_at IS NOT NULL").unionByName(seen.filter(~older))


def daily_parts(valid: DataFrame, marks: DataFrame) -> DataFrame:
    """Per purchase day: counted rows, their revenue, and rows dropped as late."""
    tagged = valid.join(marks, "received_at", "left")
    on_time = F.col("watermark").isNull() | (F.col("purchase_date") >= F.col("watermark"))
    return tagged.groupBy("purchase_date").agg(
        F.count_if(on_time).cast("long").alias("order_count"),
        F.coalesce(F.sum(F.when(on_time, F.col("sale_price"))), F.lit(0)).cast("decimal(20,2)")
        .alias("total_revenue"),
        F.count_if(~on_time).cast("long").alias("dropped_rows"),
    )


def combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy("purchase_date").agg(
        F.sum("order_count").cast("long").alias("order_count"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("dropped_rows").cast("long").alias("dropped_rows"),
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """The whole answer at once over all delivered lines (batch form)."""
    valid = inc.silver_rows(inc.classify_lines(lines)).checkpoint(eager=True)
    return combine(daily_parts(valid, watermarks(arrival_maxima(valid))))


def revenue_batch(store: TableStore, lines: DataFrame, tag: str) -> None:
    if store.published_segment(PARTS, tag) is not None:
        return
    valid = inc.silver_rows(inc.classify_lines(lines)).persist()
    try:
        here = arrival_maxima(valid)
        marks = watermarks(since(store.read(ARRIVALS, ARRIVALS_SCHEMA), here).unionByName(here))
        parts = daily_parts(valid, marks)
        parts_path = store.write_segment(PARTS, parts, name=tag)
        arrivals_path = store.write_segment(ARRIVALS, here, name=tag)
        store.publish(append={PARTS: [parts_path], ARRIVALS: [arrivals_path]})
    finally:
        valid.unpersist()


def run_daily_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> TableStore:
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        revenue_batch(store, batch, f"batch{batch_id:010d}")

    run_until_drained(announcements(spark, landing_dir, files_per_trigger), handle, checkpoint_location)
    return store


def stream_result(store: TableStore) -> DataFrame:
    return combine(store.read(PARTS, PARTS_SCHEMA))
