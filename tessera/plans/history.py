"""A warehouse that keeps what customers' details were, and sales that name them.

The customer dimension has one row per contact number and version of its name,
surname and email. A version holds from the purchase day that first showed it
until the day that showed another. Purchase days decide, not the order in
which deliveries came, so a late sale gets the version of its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.dates import day_key
from tessera.operators.timeline import latest_known
from tessera.schemas import FACT_MEASURES
from tessera.sources.tables import stored

NUMBER = "customer_contact_number"
DETAILS = ["customer_name", "customer_surname", "customer_email_address"]


def customer_versions(published: DataFrame, delivered: DataFrame) -> DataFrame:
    """number, version, details, valid_from and valid_to.

    `published` is the customer dimension so far; its details hold from the
    beginning (the smallest customer_id counts). `delivered` has the valid
    delivered rows; of a day's rows the last to arrive counts.
    """
    details = F.struct(*DETAILS)
    known = published.groupBy(NUMBER).agg(F.min(F.struct("customer_id", details.alias("details"))).getField("details").alias("details"))
    shown = delivered.groupBy(NUMBER, F.col("purchase_date").alias("valid_from")).agg(
        F.max_by(details, F.struct("received_at", "source_file", "source_line")).alias("details")
    )
    by_day = Window.partitionBy(NUMBER).orderBy(F.col("valid_from").asc_nulls_first())
    changes = (
        shown.unionByName(known, allowMissingColumns=True)
        .withColumns({"place": F.row_number().over(by_day), "before": F.lag("details").over(by_day)})
        .filter((F.col("place") == 1) | ~F.col("details").eqNullSafe(F.col("before")))
    )
    return changes.select(
        NUMBER, F.row_number().over(by_day).cast("int").alias("version"), "details.*", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to")
    )


def versioned_sales(fact: DataFrame, published: DataFrame, delivered: DataFrame, versions: DataFrame) -> DataFrame:
    """Published and delivered sales with the customer's number and its version of the purchase day."""
    own = fact.join(published.select("customer_id", NUMBER), "customer_id").select(NUMBER, "purchase_date_id", *FACT_MEASURES)
    new = delivered.select(NUMBER, day_key(F.col("purchase_date")).alias("purchase_date_id"), *FACT_MEASURES)
    sales = own.unionByName(new)
    days = sales.select(NUMBER, "purchase_date_id").distinct()
    starts = versions.select(NUMBER, day_key(F.col("valid_from")).alias("purchase_date_id"), "version")
    found = latest_known(days, starts, [NUMBER], "purchase_date_id", "version", same_day=True)
    return sales.join(found, [NUMBER, "purchase_date_id"])


def history_warehouse(fact: DataFrame, published: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the customer versions and the sales that name them; returns both as stored."""
    versions = stored(customer_versions(published, delivered), "customer-versions")
    return versions, stored(versioned_sales(fact, published, delivered, versions), "versioned-sales")


def sales_by_version(versions: DataFrame, sales: DataFrame) -> DataFrame:
    """Every customer version with its number of sales and their revenue."""
    totals = sales.groupBy(NUMBER, "version").agg(F.count(F.lit(1)).alias("order_count"), F.sum("sale_price").alias("total_revenue"))
    return versions.join(totals, [NUMBER, "version"], "left").select(
        NUMBER, "version", *DETAILS, "valid_from", "valid_to", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
    )
