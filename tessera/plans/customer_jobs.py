"""Jobs on the people behind the customer numbers: who is held twice, and whose details must go."""

from __future__ import annotations

import datetime as dt
import secrets
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import read_day, real_day
from tessera.operators.clean import silver_clean
from tessera.operators.links import linked_groups, shared_links
from tessera.plans import incremental as inc
from tessera.plans.warehouse import read_published
from tessera.sources.tables import read_extract_lines, read_sheet, stored

NUMBER, EMAIL = "customer_contact_number", "customer_email_address"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
REMOVED = "Removed"


def linked_numbers(pairs: DataFrame) -> DataFrame:
    """Contact numbers that share an email address, directly or through other numbers.

    `pairs` has contact numbers with email addresses. Addresses compare
    without outer spaces and regardless of the case of A to Z; a null number
    and an address that is null or lacks an @ link nothing. Numbers that
    share no address are left out.
    """
    email = F.translate(F.trim(EMAIL), CAPITALS, SMALL)
    known = pairs.select(NUMBER, email.alias("email")).filter(F.col(NUMBER).isNotNull() & F.col("email").contains("@")).distinct()
    groups = linked_groups(shared_links(known, NUMBER, "email"))
    sizes = groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_key").select(F.col("member").alias(NUMBER), F.col("group_key").alias("group_number"), "group_size")


def linked_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers held under several numbers in the sheet, the warehouse and the valid delivered rows."""
    delivered = inc.silver_rows(inc.classify_lines(read_extract_lines(spark, source_dir)))
    sources = [read_sheet(spark, source_dir), read_published(spark, source_dir).customer, delivered]
    return linked_numbers(reduce(DataFrame.union, [s.select(NUMBER, EMAIL) for s in sources]))


def expired_numbers(sheet: DataFrame, customer: DataFrame, fact: DataFrame, before: dt.date) -> DataFrame:
    """Numbers whose latest purchase lies before the day `before`, with their rows in the sheet and the dimension.

    Purchases count from the sheet and from the fact. A number without any
    purchase day is not among them.
    """
    bought = silver_clean(sheet).groupBy(NUMBER).agg(F.max("purchase_date").alias("latest"), F.count(F.lit(1)).alias("sheet_rows"))
    days = fact.groupBy("customer_id").agg(F.max(real_day(F.col("purchase_date_id"))).alias("latest"))
    held = customer.join(days, "customer_id", "left").groupBy(NUMBER).agg(F.max("latest").alias("latest"), F.count(F.lit(1)).alias("customer_rows"))
    return (
        bought.unionByName(held, allowMissingColumns=True).groupBy(NUMBER)
        .agg(F.max("latest").alias("latest"), F.sum("sheet_rows").alias("sheet_rows"), F.sum("customer_rows").alias("customer_rows"))
        .filter(F.col(NUMBER).isNotNull() & (F.col("latest") < F.lit(before))).drop("latest")
    )


def pseudonymised(rows: DataFrame, expired: DataFrame, key: DataFrame, kept: Column | None = None) -> DataFrame:
    """`rows` without the personal details of `expired` numbers; all other values and rows as they were.

    Rows that are `kept` surely have no expired number, so they stay where they are.

    The pseudonym is a digest of the number and a secret, the only value of
    `key`. It enters as a subquery, so that plans and event logs don't show it.
    """
    pseudonym = F.concat(F.lit("removed-"), F.substring(F.sha2(F.concat(key.scalar(), F.col(NUMBER)), 256), 1, 40))
    values = {"customer_name": F.lit(REMOVED), "customer_surname": F.lit(REMOVED), EMAIL: F.lit(None), NUMBER: pseudonym}
    is_kept = F.lit(False) if kept is None else F.coalesce(kept, F.lit(False))
    marked = rows.filter(~is_kept).join(expired.select(NUMBER, F.lit(True).alias("_expired")), NUMBER, "left")
    cleared = marked.select(*[F.when(F.col("_expired"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in rows.columns])
    return cleared if kept is None else rows.filter(is_kept).unionByName(cleared)


def pseudonymise(sheet: DataFrame, customer: DataFrame, fact: DataFrame, before: dt.date) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write copies of the sheet and the customer dimension without the details of customers who stopped buying.

    Returns both copies and a summary with a row for each. The secret behind
    the pseudonyms is new in each run and kept nowhere, so nobody can work
    out a pseudonym's number later, or find a number's pseudonym.
    """
    key = sheet.sparkSession.createDataFrame([(secrets.token_hex(32),)], "key string")
    expired = expired_numbers(sheet, customer, fact, before).persist(StorageLevel.MEMORY_AND_DISK)
    recent = F.col(NUMBER).isNull() | (read_day(F.col("purchase_date")) >= F.lit(before))  # a number that bought since isn't expired
    cleared_rows = {"sheet": pseudonymised(sheet, expired, key, kept=recent), "customer": pseudonymised(customer, expired, key)}
    copies = {name: stored(rows, f"cleared-{name}") for name, rows in cleared_rows.items()}
    cleared = expired.agg(F.sum("sheet_rows").alias("sheet"), F.sum("customer_rows").alias("customer")).first()
    expired.unpersist()
    counts = [
        copy.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(NUMBER).alias("customers")).select(
            F.lit({"sheet": "sheet", "customer": "wh_customer"}[name]).alias("table_name"), "total_rows",
            F.lit(cleared[name] or 0).cast("long").alias("cleared_rows"), "customers",
        )
        for name, copy in copies.items()
    ]
    return copies["sheet"], copies["customer"], counts[0].union(counts[1])


def pseudonymise_old_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clear the details of customers without a purchase since July 2022; rows and customers per table."""
    wh = read_published(spark, source_dir)
    return pseudonymise(read_sheet(spark, source_dir), wh.customer, wh.fact, dt.date(2022, 7, 1))[2]
