"""The warehouse reports.

Each report first aggregates the fact on the foreign key it needs (partial
aggregation runs map-side, so the hot shop or product collapses to one row
per task before any shuffle), then joins the much smaller per-member
totals to the dimension, then groups by the report's columns. The join
drops fact rows whose key names no member. Revenue is the plain sum of
sale_price; "orders" and "units" are row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.money import exact_average
from tessera.functions.text import fold


def _totals_by(fact: DataFrame, key: str | list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("sale_price").alias("total_revenue")
    )


def _regroup(df: DataFrame, group: list) -> DataFrame:
    return df.groupBy(*group).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
    )


def revenue_by_continent(fact: DataFrame, location: DataFrame, folded: bool = False) -> DataFrame:
    """Sales count, revenue and exact average sale per continent, top first.

    With `folded`, continents are grouped regardless of letter case and
    trailing spaces and the output shows the folded text.
    """
    per_location = _totals_by(fact, "location_id")
    continent = fold(F.col("continent")) if folded else F.col("continent")
    joined = per_location.join(
        location.select("location_id", continent.alias("continent")), "location_id", "inner"
    )
    out = _regroup(joined, ["continent"])
    return out.select(
        "continent",
        exact_average(F.col("total_revenue"), F.col("order_count")).alias("avg_order_value"),
        F.col("order_count").cast("long").alias("order_count"),
        "total_revenue",
    ).orderBy(F.desc("total_revenue"), "continent")


def monthly_sales_trend(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales per purchase month, in calendar order; months without sales absent."""
    per_day = _totals_by(fact, "purchase_date_id")
    joined = per_day.join(
        calendar.select(
            F.col("date_id").alias("purchase_date_id"), "year", "month_number", "month_name"
        ),
        "purchase_date_id",
        "inner",
    )
    out = _regroup(joined, ["year", "month_number", "month_name"])
    return out.select(
        "year", "month_number", "month_name",
        F.col("order_count").cast("long").alias("order_count"), "total_revenue",
    ).orderBy("year", "month_number")


def top_products(fact: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The n product groups with the highest revenue, storage types merged.

    Ties are broken on the group columns, ascending, so the result is
    repeatable. The limit sits directly on the sort (a top-k, not a sort).
    """
    per_product = _totals_by(fact, "product_id")
    group = ["pc_make", "pc_model", "storage_capacity", "ram"]
    joined = per_product.join(product.select("product_id", *group), "product_id", "inner")
    out = _regroup(joined, group)
    return (
        out.select(*group, F.col("order_count").cast("long").alias("units_sold"), "total_revenue")
        .orderBy(F.desc("total_revenue"), *group)
        .limit(n)
    )


def revenue_by_department(fact: DataFrame, employee: DataFrame) -> DataFrame:
    per_employee = _totals_by(fact, "employee_id")
    joined = per_employee.join(
        employee.select("employee_id", "sales_person_department"), "employee_id", "inner"
    )
    out = _regroup(joined, ["sales_person_department"])
    return out.select(
        "sales_person_department",
        F.col("order_count").cast("long").alias("order_count"),
        "total_revenue",
    ).orderBy(F.desc("total_revenue"), "sales_person_department")


SHIPPED = "Shipped"
NOT_SHIPPED = "Not Yet Shipped"


def shipment_status(fact: DataFrame) -> DataFrame:
    """Shipped against not yet shipped: a NULL ship key means not shipped."""
    status = F.when(F.col("ship_date_id").isNull(), F.lit(NOT_SHIPPED)).otherwise(F.lit(SHIPPED))
    return fact.groupBy(status.alias("shipment_status")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("sale_price").cast("decimal(20,2)").alias("total_revenue"),
    )


def avg_days_to_ship(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean whole days from purchase to ship, truncated toward zero.

    Both date keys are looked up in the calendar (the role-playing join);
    sales whose either day is missing from it are left out. The fact is
    first reduced to one row per (purchase day, ship day) pair, which is
    bounded by the calendar, not by the sales.
    """
    pairs = (
        fact.filter(F.col("ship_date_id").isNotNull())
        .groupBy("purchase_date_id", "ship_date_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cal = calendar.select("date_id", "full_date")
    p = cal.select(F.col("date_id").alias("purchase_date_id"), F.col("full_date").alias("p_day"))
    s = cal.select(F.col("date_id").alias("ship_date_id"), F.col("full_date").alias("s_day"))
    joined = pairs.join(F.broadcast(p), "purchase_date_id").join(F.broadcast(s), "ship_date_id")
    agg = joined.agg(
        F.sum(F.datediff("s_day", "p_day").cast("long") * F.col("n")).alias("gap_total"),
        F.sum("n").alias("gap_count"),
    )
    return agg.select(
        F.when(
            F.col("gap_count") > 0, F.call_function("div", F.col("gap_total"), F.col("gap_count"))
        ).cast("int").alias("avg_days_to_ship")
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Who of each month's new customers buys again in later months, and for how much.

    Sales are first reduced to one row per customer and month, so the
    walk-in customer is as small as any other when a customer's months meet.
    """
    month = F.expr("purchase_date_id div 100").cast("int")
    monthly = fact.groupBy("customer_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_price").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = lambda c: F.expr(f"{c} div 100") * 12 + F.col(c) % 100
    cohorts = (
        monthly.withColumn("cohort_month", first)
        .withColumn("months_since", (months("month") - months("cohort_month")).cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").cast("long").alias("order_count"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "customers", "order_count", "total_revenue"
    )


def open_orders_by_month(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales bought but not shipped at the end of each calendar month.

    Sales are reduced to one row per pair of purchase and ship month; only
    those rows, as many as the calendar allows, are spread over the months
    in which they stay open.
    """
    index = lambda key: F.expr(f"({key} div 10000) * 12 + ({key} div 100) % 100")
    months = calendar.select("year", "month_number").distinct().withColumn(
        "month", F.col("year").cast("int") * 12 + F.col("month_number")
    )
    pairs = fact.groupBy(index("purchase_date_id").alias("bought"), index("ship_date_id").alias("shipped")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sale_price").alias("value"),
        F.min("purchase_date_id").alias("oldest"),
    )
    last = months.agg(F.max("month").cast("long")).scalar()
    spans = pairs.withColumn("until", F.least(F.col("shipped") - 1, last)).filter(F.col("bought") <= F.col("until"))
    still_open = (
        spans.select(F.explode(F.sequence("bought", "until")).alias("month"), "orders", "value", "oldest")
        .groupBy("month")
        .agg(F.sum("orders").alias("orders"), F.sum("value").alias("value"), F.min("oldest").alias("oldest"))
    )
    return months.join(still_open, "month", "left").select(
        "year", "month_number",
        F.coalesce("orders", F.lit(0)).cast("long").alias("open_orders"),
        F.coalesce("value", F.lit(0)).cast("decimal(20,2)").alias("open_value"),
        F.col("oldest").cast("int").alias("oldest_purchase_date_id"),
    )


PLACE = ["continent", "country_or_state", "province_or_city"]
TIME = ["year", "quarter", "month_number"]


def sales_cube(fact: DataFrame, location: DataFrame, calendar: DataFrame, task_sales: int = 50_000) -> DataFrame:
    """Totals and distinct customers at every level of place and of time.

    A NULL level column means all its values. All sales of a customer go to
    one task, which reduces them to one row per level's values, so customers
    can then be counted without telling them apart again. Tasks get about
    `task_sales` sales each, as every one is repeated for the sixteen pairs
    of levels.
    """
    days = calendar.select(F.col("date_id").alias("purchase_date_id"), *TIME)
    joined = (
        fact.select("location_id", "purchase_date_id", "customer_id", "sale_price", "cost_price")
        .join(location.select("location_id", *PLACE), "location_id").join(days, "purchase_date_id")
        .select(*PLACE, *TIME, "customer_id", "sale_price", "cost_price")
    )
    by_customer = joined.repartition(1 + fact.count() // task_sales, "customer_id")
    lowest = by_customer.groupBy(*PLACE, *TIME, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("sale_price").alias("revenue"), F.sum("cost_price").alias("cost")
    )
    levels = [(p, t) for p in range(len(PLACE) + 1) for t in range(len(TIME) + 1)]
    level = F.explode(F.array(*[F.struct(F.lit(p).alias("place"), F.lit(t).alias("time")) for p, t in levels]))
    shown = [F.when(F.col(f"level.{kind}") > i, F.col(c)).alias(c) for kind, columns in (("place", PLACE), ("time", TIME)) for i, c in enumerate(columns)]
    at_level = lowest.withColumn("level", level).select("level", *shown, "customer_id", "orders", "revenue", "cost")
    per_customer = at_level.groupBy("level", *PLACE, *TIME, "customer_id").agg(*[F.sum(c).alias(c) for c in ("orders", "revenue", "cost")])
    return per_customer.groupBy("level", *PLACE, *TIME).agg(
        F.sum("orders").cast("long").alias("order_count"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.sum("cost").cast("decimal(20,2)").alias("total_cost"),
        F.count("customer_id").alias("customers"),
    ).drop("level")
