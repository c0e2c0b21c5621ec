"""Small stored summaries of sales that can be combined without reading the sales again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import real_day

# 2^16 kept hashes: exact up to so many customers, 0.4 % standard error beyond.
CUSTOMER_SKETCH = 16
# Error of rank about 0.3 %, also after any number of merges.
PRICE_SKETCH = 1000


def customers_by_quarter(fact: DataFrame) -> DataFrame:
    """quarter (year times 10 plus quarter) and a sketch of its distinct customers."""
    day = F.col("purchase_date_id")
    quarter = (F.floor(day / 10000) * 10 + F.ceil(F.floor(day / 100) % 100 / 3)).cast("int")
    return fact.groupBy(quarter.alias("quarter")).agg(F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"))


def shared_customers(quarters: DataFrame) -> DataFrame:
    """For every two quarters, the earlier first: estimated customers of each, of both and of either."""
    names = sorted(row.quarter for row in quarters.select("quarter").collect())  # four a year
    later = F.filter(F.array(*[F.lit(n) for n in names]).cast("array<int>"), lambda q: q > F.col("quarter"))
    first = quarters.select(F.col("quarter").alias("first_quarter"), F.col("customers").alias("a"), F.explode(later).alias("second_quarter"))
    second = quarters.select(F.col("quarter").alias("second_quarter"), F.col("customers").alias("b"))
    return first.join(second, "second_quarter").select(
        "first_quarter", "second_quarter",
        F.theta_sketch_estimate("a").alias("first_customers"), F.theta_sketch_estimate("b").alias("second_customers"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared_customers"),
        F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(CUSTOMER_SKETCH))).alias("all_customers"),
    )


def prices_by_day(fact: DataFrame) -> DataFrame:
    """day, its number of sales, and a quantile sketch of their prices in cents; keys that name no day are left out."""
    cents = (F.col("sale_price") * 100).cast("long")
    return fact.select(real_day(F.col("purchase_date_id")).alias("day"), cents.alias("cents")).filter("day IS NOT NULL").groupBy("day").agg(
        F.count(F.lit(1)).alias("order_count"), F.kll_sketch_agg_bigint("cents", PRICE_SKETCH).alias("prices")
    )


def price_percentiles(days: DataFrame) -> DataFrame:
    """Sales, median and 95th percentile price of every month, quarter and year, from the daily summaries."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("day", p).alias("period_start")) for p in ("month", "quarter", "year")])
    merged = days.select(F.explode(periods).alias("p"), "order_count", "prices").groupBy("p.period_type", "p.period_start").agg(
        F.sum("order_count").alias("order_count"), F.kll_merge_agg_bigint("prices", PRICE_SKETCH).alias("prices")
    )
    price = lambda rank: (F.kll_sketch_get_quantile_bigint("prices", F.lit(rank)).cast("decimal(20,0)") / 100).cast("decimal(10,2)")
    return merged.select("period_type", "period_start", "order_count", price(0.5).alias("median_price"), price(0.95).alias("p95_price"))
