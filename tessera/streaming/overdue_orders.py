"""Sales that are still unshipped 30 days after purchase, reported once each.

A sale is judged on the first arrival, its own first or a later one, that is
received more than 30 days after its purchase day. Lines delivered later
change nothing, so each sale is reported at most once.

The stream keeps one row per sale and micro-batch: when it was first delivered
and when first delivered as shipped. These rows lie in order of purchase day,
and a micro-batch reads only the days that fall due with it and those of its own
late sales. Reports and kept rows are published together under the batch's id,
so a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans import incremental as inc
from tessera.schemas import MONEY
from tessera.sources.store import TableStore
from tessera.streaming.source import FILES_PER_TRIGGER, announcements, run_until_drained

DAYS_TO_SHIP = 30
SALE = [
    "customer_contact_number", "pc_make", "pc_model", "storage_type", "storage_capacity", "ram", "purchase_date", "sale_price",
]
SALES, OVERDUE, LATEST = "delivered_sales", "overdue_orders", "latest_arrival"
TYPES = {"purchase_date": T.DateType(), "sale_price": MONEY}
SALE_FIELDS = [T.StructField(c, TYPES.get(c, T.StringType())) for c in SALE]
SALES_SCHEMA = T.StructType([*SALE_FIELDS, *(T.StructField(c, T.TimestampNTZType()) for c in ("first_seen", "first_shipped"))])
OVERDUE_SCHEMA = T.StructType([*SALE_FIELDS, T.StructField("reported_at", T.TimestampNTZType())])


def merged(sales: DataFrame) -> DataFrame:
    """One row per sale from the rows of several batches."""
    return sales.groupBy(*SALE).agg(F.min("first_seen").alias("first_seen"), F.min("first_shipped").alias("first_shipped"))


def falling_due(kept: DataFrame, here: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """The kept rows of sales that no arrival up to `latest` has judged, and of those that `here` holds again."""
    if latest is None:
        return kept
    judged = F.col("purchase_date") < F.lit(latest.date() - dt.timedelta(days=DAYS_TO_SHIP))
    again = here.filter(judged).select(F.xxhash64(*SALE).alias("_sale"), F.col("purchase_date").alias("_day")).distinct()
    repeated = kept.filter(judged).join(
        again, (F.col("purchase_date") == F.col("_day")) & (F.xxhash64(*SALE) == F.col("_sale")), "left_semi"
    )
    return kept.filter(~judged).unionByName(repeated)


def overdue(sales: DataFrame, arrivals: list[dt.datetime], latest: dt.datetime | None) -> DataFrame:
    """Those of `sales` that one of `arrivals` judges and finds unshipped; `latest` is the arrival before them."""
    due = lambda at: F.date_add("purchase_date", DAYS_TO_SHIP) < at.cast("date")
    stamps = F.array(*[F.lit(a.isoformat()).cast("timestamp_ntz") for a in arrivals])
    judging = F.array_min(F.filter(stamps, lambda at: (at >= F.col("first_seen")) & due(at)))
    before = F.lit(False)
    if latest is not None:
        last = F.lit(latest.isoformat()).cast("timestamp_ntz")
        before = (F.col("first_seen") <= last) & due(last)
    unshipped = F.col("first_shipped").isNull() | (F.col("first_shipped") > F.col("reported_at"))
    return sales.filter(~before).withColumn("reported_at", judging).filter(F.col("reported_at").isNotNull() & unshipped).select(
        *OVERDUE_SCHEMA.names
    )


def overdue_batch(store: TableStore, lines: DataFrame, tag: str) -> None:
    if store.published_segment(SALES, tag) is not None:
        return
    arrivals = sorted(r.received_at for r in lines.select("received_at").distinct().collect())  # one stamp per arrival
    known = store.current().meta.get(LATEST)
    latest = dt.datetime.fromisoformat(known) if known else None
    rows = inc.silver_rows(inc.classify_lines(lines)).filter("purchase_date IS NOT NULL").select(
        *SALE, F.col("received_at").alias("first_seen"), F.when(F.col("ship_date").isNotNull(), F.col("received_at")).alias("first_shipped")
    )
    path = store.write_segment(SALES, merged(rows).sortWithinPartitions("purchase_date"), name=tag)
    here = store.spark.read.schema(SALES_SCHEMA).parquet(path)
    kept = falling_due(store.read(SALES, SALES_SCHEMA), here, latest)
    fallen = F.col("purchase_date") < F.lit(arrivals[-1].date() - dt.timedelta(days=DAYS_TO_SHIP))
    found = overdue(merged(kept.unionByName(here).filter(fallen)), arrivals, latest)
    store.publish(
        append={SALES: [path], OVERDUE: [store.write_segment(OVERDUE, found, name=tag)]},
        meta={LATEST: max(arrivals[-1], latest or arrivals[-1]).isoformat()},
    )


def run_overdue_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Follow every delivery announced by now; returns all reports so far, one row per overdue sale.

    Deliveries are announced in the order of received_at, those with the same
    stamp together. Sales without a purchase day are never overdue.
    """
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        overdue_batch(store, batch, f"batch{batch_id:010d}")

    run_until_drained(announcements(spark, landing_dir, files_per_trigger), handle, checkpoint_location)
    return store.read(OVERDUE, OVERDUE_SCHEMA)
