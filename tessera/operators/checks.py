"""Warehouse constraints as table checks that return their violations.

Parquet tables accept a NULL in a required column and cannot declare a key,
so the rules are checked by queries: each returns the violations (zero
counts included where a count is asked for) and the load jobs refuse to
publish when any is found.

The foreign-key check first reduces the fact to its distinct keys per role
with their row counts (one scan; partial aggregation map-side), so the anti
joins against the dimensions handle a table the size of the dimensions,
never the size of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import fold, join_key_text

# Lists of keys up to this many rows are broadcast.
BROADCAST_KEYS = 200_000


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zeros included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"
    ).select("table_name", "column_name", F.col("null_rows").cast("long"))


def repeated_keys(df: DataFrame, table_name: str, key: list[str]) -> DataFrame:
    """Key values held by two or more rows; rows with a NULL key part skipped."""
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    dup = present.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
    return dup.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(key)).alias("key_name"),
        join_key_text(key).alias("key_value"),
        F.col("row_count").cast("long"),
    )


def _role_keys(fact: DataFrame, roles: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """(role, fk) for every non-null key of every role, in one projection."""
    pairs = ", ".join(f"'{role}', CAST(`{fk}` AS BIGINT)" for role, fk, _, _ in roles)
    return fact.selectExpr(f"stack({len(roles)}, {pairs}) AS (role, fk)", "sale_id").filter(
        F.col("fk").isNotNull()
    )


def _dimension_keys(roles: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    parts = [
        dim.select(F.lit(role).alias("role"), F.col(pk).cast("long").alias("fk"))
        for role, _, dim, pk in roles
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def foreign_key_orphans(fact: DataFrame, roles: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """(role, orphans, orphan_keys) per role, zeros included.

    `roles` lists (role, fact column, dimension, dimension key).
    """
    per_key = _role_keys(fact, roles).groupBy("role", "fk").agg(F.count(F.lit(1)).alias("rows"))
    orphans = per_key.join(_dimension_keys(roles), ["role", "fk"], "left_anti")
    found = orphans.groupBy("role").agg(
        F.sum("rows").alias("orphans"), F.count(F.lit(1)).alias("orphan_keys")
    )
    names = fact.sparkSession.createDataFrame([(r[0],) for r in roles], "role string")
    return names.join(found, "role", "left").select(
        "role",
        F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
        F.coalesce(F.col("orphan_keys"), F.lit(0)).cast("long").alias("orphan_keys"),
    )


def orphan_rows(fact: DataFrame, roles: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """(sale_id, role, missing_key) for every fact row and role with no member.

    The orphan keys are found first, on the reduced (role, key) table. There
    are few of them as a rule, so they are sent to the fact rows, which then
    stay where they are.
    """
    keyed = _role_keys(fact, roles)
    distinct_keys = keyed.select("role", "fk").distinct()
    missing = distinct_keys.join(_dimension_keys(roles), ["role", "fk"], "left_anti").checkpoint(eager=True)
    if missing.count() <= BROADCAST_KEYS:
        missing = F.broadcast(missing)
    return keyed.join(missing, ["role", "fk"], "left_semi").select(
        "sale_id", "role", F.col("fk").alias("missing_key")
    )


def folded_key_collisions(location: DataFrame) -> DataFrame:
    """Shop keys that differ only in case or trailing spaces."""
    key = ["continent", "country_or_state", "province_or_city", "shop_name"]
    folded = location.select("location_id", *[fold(F.col(c)).alias(c) for c in key])
    return (
        folded.groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.min("location_id").alias("first_id"),
            F.max("location_id").alias("last_id"),
        )
        .filter("members > 1")
        .select(*key, F.col("members").cast("long"), "first_id", "last_id")
    )


def sales_of_collisions(location: DataFrame, fact: DataFrame) -> DataFrame:
    """What each group of colliding shop keys sold, and how much of it a merge into the first shop would move.

    Sales are summed per shop before they meet the shops, so a shop with
    many sales is no larger than the others.
    """
    key = ["continent", "country_or_state", "province_or_city", "shop_name"]
    per_shop = fact.groupBy("location_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_price").alias("revenue"))
    folded = location.select("location_id", *[fold(F.col(c)).alias(c) for c in key])
    shops = folded.join(folded_key_collisions(location).select(*key, "members", "first_id"), key)
    moved = F.col("location_id") != F.col("first_id")
    orders = lambda which: F.coalesce(F.sum(F.when(which, F.col("orders"))), F.lit(0)).cast("long")
    revenue = lambda which: F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)")
    return shops.join(per_shop, "location_id", "left").groupBy(*key, "members", "first_id").agg(
        orders(F.lit(True)).alias("order_count"), revenue(F.lit(True)).alias("total_revenue"),
        orders(moved).alias("moved_orders"), revenue(moved).alias("moved_revenue"),
    )


def repeat_candidates(df: DataFrame, values: list[str]) -> DataFrame:
    """The rows whose `values` may occur in another row too: those that share a hash of them.

    Only the hash is shuffled to find them, not the values.
    """
    digest = F.xxhash64(*values)
    shared = df.select(digest.alias("_h")).groupBy("_h").count().filter("count > 1").select("_h")
    return df.withColumn("_h", digest).join(shared, "_h", "left_semi").drop("_h")


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Groups of rows equal in every column but `key`: the values, copies, first and last key."""
    values = [c for c in df.columns if c != key]
    return (
        repeat_candidates(df, values).groupBy(*values)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(key).alias(f"first_{key}"),
            F.max(key).alias(f"last_{key}"),
        )
        .filter("copies > 1")
        .select(*values, F.col("copies").cast("long"), f"first_{key}", f"last_{key}")
    )
