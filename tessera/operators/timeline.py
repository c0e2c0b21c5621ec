"""Sales along the calendar: latest known values, open orders, moving windows.

Every operator first reduces its rows to one per key and day. What is then put
in order for one key is bounded by the number of days, however many sales a
shop, product or customer has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import real_day


def latest_known(wanted: DataFrame, known: DataFrame, keys: list[str], day: str, value: str, same_day: bool) -> DataFrame:
    """`wanted` (keys, day) with the latest `value` that `known` (keys, day, value) has before that day.

    With `same_day`, a value of the day itself counts too. Both tables have
    at most one row per keys and day; a NULL day in `known` lies before all
    others. The value is NULL where none is known.
    """
    first = F.lit(0)
    known_rows = known.select(*keys, day, value, (first if same_day else F.lit(1)).alias("_place"), F.lit(False).alias("_wanted"))
    wanted_rows = wanted.select(*keys, day, (F.lit(1) if same_day else first).alias("_place"), F.lit(True).alias("_wanted"))
    order = Window.partitionBy(*keys).orderBy(F.col(day).asc_nulls_first(), "_place")
    both = known_rows.unionByName(wanted_rows, allowMissingColumns=True)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(order)).filter("_wanted").select(*keys, day, value)


def price_against_market(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Each sale with its product's market price of the latest earlier day.

    `prices` has product_id, purchase_date (the day from which a price holds)
    and pc_market_price; of several for one day the smallest counts.
    """
    day_of = F.year("purchase_date") * 10000 + F.month("purchase_date") * 100 + F.dayofmonth("purchase_date")
    known = prices.groupBy("product_id", day_of.alias("purchase_date_id")).agg(
        F.min(F.struct("pc_market_price", F.col("purchase_date").alias("market_date"))).alias("market")
    )
    days = fact.select("product_id", "purchase_date_id").distinct()
    found = latest_known(days, known, ["product_id"], "purchase_date_id", "market", same_day=False).filter("market IS NOT NULL")
    price = F.col("market.pc_market_price")
    return fact.join(found, ["product_id", "purchase_date_id"], "left").select(
        "sale_id", "product_id", "purchase_date_id", "sale_price", F.col("market.market_date").alias("market_date"),
        price.alias("market_price"), (F.col("sale_price") - price).cast("decimal(11,2)").alias("price_difference"),
    )


def peak_open_orders(fact: DataFrame) -> DataFrame:
    """Each shop's largest number of sales bought but not shipped, and the first day it was reached.

    A sweep over the days on which a shop's backlog changes: sales add to it on
    their purchase day and leave it on their ship day.
    """
    bought, shipped = F.col("purchase_date_id"), F.col("ship_date_id")
    change = lambda day, sign: F.struct(day.alias("day"), F.lit(sign).alias("orders"), (F.col("sale_price") * sign).alias("value"))
    changes = F.when(shipped.isNull(), F.array(change(bought, 1))).otherwise(F.array(change(bought, 1), change(shipped, -1)))
    daily = (
        fact.filter(shipped.isNull() | (shipped > bought)).select("location_id", F.explode(changes).alias("c"))
        .groupBy("location_id", "c.day").agg(F.sum("c.orders").alias("orders"), F.sum("c.value").alias("value"))
    )
    upto = Window.partitionBy("location_id").orderBy("day")
    running = daily.select("location_id", "day", F.sum("orders").over(upto).alias("orders"), F.sum("value").over(upto).alias("value"))
    peak = F.max(F.struct("orders", (-F.col("day")).alias("earliest"), "value"))
    return running.groupBy("location_id").agg(peak.alias("peak")).select(
        "location_id", (-F.col("peak.earliest")).cast("int").alias("peak_date_id"), F.col("peak.orders").cast("long").alias("open_orders"),
        F.col("peak.value").cast("decimal(20,2)").alias("open_value"),
    )


def shop_revenue(fact: DataFrame, days: int) -> DataFrame:
    """Sales and revenue of each shop over the last `days` days, for every day on which it sold something.

    The window counts calendar days, so quiet ones take up room; their
    number is returned too. Sales whose purchase key names no day are left out.
    """
    number: Column = F.unix_date(real_day(F.col("purchase_date_id")))
    daily = fact.withColumn("day", number).filter("day IS NOT NULL").groupBy("location_id", "purchase_date_id", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_price").alias("revenue")
    )
    window = Window.partitionBy("location_id").orderBy("day").rangeBetween(1 - days, 0)
    return daily.select(
        "location_id", "purchase_date_id", F.sum("orders").over(window).alias("order_count"),
        F.sum("revenue").over(window).cast("decimal(20,2)").alias("total_revenue"),
        (F.lit(days) - F.count(F.lit(1)).over(window)).cast("int").alias("quiet_days"),
    )
