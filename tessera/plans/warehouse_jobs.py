"""Reports and integrity checks over the published warehouse (wh_* tables)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_attributes, real_day
from tessera.operators import checks, reports
from tessera.plans.warehouse import PUBLISHED_NAMES, ROLES, UNIQUE_KEYS, read_published, required


def revenue_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.revenue_by_continent(wh.fact, wh.location)


def revenue_by_continent_folded(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.revenue_by_continent(wh.fact, wh.location, folded=True)


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.monthly_sales_trend(wh.fact, wh.calendar)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.top_products(wh.fact, wh.product)


def revenue_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.revenue_by_department(wh.fact, wh.employee)


def shipment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipment_status(read_published(spark, source_dir).fact)


def avg_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.avg_days_to_ship(wh.fact, wh.calendar)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_retention(read_published(spark, source_dir).fact)


def open_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.open_orders_by_month(wh.fact, wh.calendar)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return reports.sales_cube(wh.fact, wh.location, wh.calendar)


# ----- integrity -------------------------------------------------------------

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every required column of the six published tables."""
    wh = read_published(spark, source_dir)
    parts = [checks.null_counts(wh.table(r), PUBLISHED_NAMES[r], required(r)) for r in ROLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate and natural key values in the published tables."""
    wh = read_published(spark, source_dir)
    parts = [
        checks.repeated_keys(wh.table(r), PUBLISHED_NAMES[r], key)
        for r in ROLES
        for key in UNIQUE_KEYS[r]
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return checks.foreign_key_orphans(wh.fact, wh.fk_roles())


def orphan_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = read_published(spark, source_dir)
    return checks.orphan_rows(wh.fact, wh.fk_roles())


def shop_duplicates_by_fold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of shops that differ only in case or trailing spaces."""
    wh = read_published(spark, source_dir)
    return checks.sales_of_collisions(wh.location, wh.fact)


def folded_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.folded_key_collisions(read_published(spark, source_dir).location)


def duplicate_fact_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales loaded more than once: equal in every column except sale_id.

    Two passes keep the shuffle small on a large fact: first only a 64-bit
    hash of the fifteen values is counted (partial aggregation map-side),
    then just the rows whose hash repeats are grouped on the real values,
    so a hash collision can never merge different sales. Grouping treats
    two NULLs as equal, as GROUP BY does.
    """
    return checks.repeated_rows(read_published(spark, source_dir).fact, "sale_id")


def calendar_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maximal runs of missing days between the calendar's first and last day.

    A row's day is the one its key names; keys that name no day are ignored.
    Each day is compared with the one before it over the calendar, which has
    one row per day (bounded by the date range, not the sales).
    """
    days = read_published(spark, source_dir).calendar.select(real_day(F.col("date_id")).alias("day")).filter("day IS NOT NULL").distinct()
    gaps = days.select("day", F.lag("day").over(Window.orderBy("day")).alias("before")).filter(F.datediff("day", "before") > 1)
    return gaps.select(
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", "before") - 1).cast("int").alias("days"),
    )


def calendar_attribute_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows whose stored attributes disagree with the day that their key names.

    A key that names no day gives one row, for the key itself.
    """
    calendar = read_published(spark, source_dir).calendar.withColumn("_day", real_day(F.col("date_id")))
    compared = lambda name, expected: F.struct(
        F.lit(name).alias("column_name"), F.col(name).cast("string").alias("stored"), expected.cast("string").alias("expected")
    )
    attributes = [compared(n, e) for n, e in calendar_attributes(F.col("_day")).items() if n != "date_id"]
    unreal = F.array(compared("date_id", F.lit(None)))
    pairs = calendar.select("date_id", "_day", F.explode(F.when(F.col("_day").isNull(), unreal).otherwise(F.array(*attributes))).alias("c"))
    return pairs.filter(F.col("_day").isNull() | ~F.col("c.stored").eqNullSafe(F.col("c.expected"))).select(
        "date_id", "c.column_name", "c.stored", "c.expected"
    )
