"""Column profiling: placeholders, ranges, variants, padding, widths, duplicates.

Every profile is one aggregate pass over the table, with one output row
per column produced by `stack` (an unpivot of the single aggregate row), so
the cost does not grow with the number of columns profiled beyond the
aggregate's width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import is_unshipped, read_day
from tessera.functions.text import is_padded, join_key_text
from tessera.operators.checks import repeat_candidates


def _unpivot(agg: DataFrame, columns: list[str], measures: list[str], out: list[str]) -> DataFrame:
    """Turn one row of `<col>__<measure>` values into one row per column."""
    parts = ", ".join(
        ", ".join([f"'{c}'"] + [f"`{c}__{m}`" for m in measures]) for c in columns
    )
    cols = ", ".join(["column_name", *out])
    return agg.selectExpr(f"stack({len(columns)}, {parts}) AS ({cols})")


def profile_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, nulls, blanks, na_tokens); blanks and N/A after trimming spaces."""
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__n"),
            F.count_if(col.isNotNull() & (F.trim(col) == "")).alias(f"{c}__b"),
            F.count_if(F.trim(col) == "N/A").alias(f"{c}__a"),
        ]
    out = _unpivot(df.agg(*aggs), columns, ["n", "b", "a"], ["nulls", "blanks", "na_tokens"])
    return out.select(
        "column_name", *[F.col(c).cast("long").alias(c) for c in ["nulls", "blanks", "na_tokens"]]
    )


def profile_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, nulls, min_value, max_value), ranges exact as decimal(20,2)."""
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__n"),
            F.min(c).cast("decimal(20,2)").alias(f"{c}__lo"),
            F.max(c).cast("decimal(20,2)").alias(f"{c}__hi"),
        ]
    out = _unpivot(df.agg(*aggs), columns, ["n", "lo", "hi"], ["nulls", "min_value", "max_value"])
    return out.select("column_name", F.col("nulls").cast("long"), "min_value", "max_value")


def find_padded_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, row_count) of values with leading or trailing U+0020."""
    agg = df.agg(*[F.count_if(is_padded(F.col(c))).alias(f"{c}__p") for c in columns])
    out = _unpivot(agg, columns, ["p"], ["row_count"])
    return out.select("column_name", F.col("row_count").cast("long"))


def check_domains(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """(column_name, max_length, violations, longest) against declared widths."""
    columns = list(widths)
    aggs = []
    for c in columns:
        aggs += [
            F.count_if(F.length(c) > widths[c]).alias(f"{c}__v"),
            F.max(F.length(c)).alias(f"{c}__l"),
        ]
    out = _unpivot(df.agg(*aggs), columns, ["v", "l"], ["violations", "longest"])
    width = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(widths[c]))])
    return out.select(
        "column_name",
        width[F.col("column_name")].cast("int").alias("max_length"),
        F.col("violations").cast("long"),
        F.col("longest").cast("int"),
    )


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, row_count) for every value of each column, NULL included.

    The columns are unpivoted into (column, value) pairs and counted in one
    aggregation; partial aggregation collapses each task's pairs first.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long_form = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    return long_form.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def approx_cardinality(df: DataFrame, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """(column_name, approx_distinct): HyperLogLog++ estimates, one pass.

    The columns are unpivoted into (column, value-as-text) pairs and grouped
    by column, so each task keeps one sketch per column and merges them map
    side. Text of a number is canonical for its type, so numbers compare by
    value. With rsd 0.01 the relative standard error is 1%, well within 5%
    of the exact count; small counts are exact (linear counting).
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long_form = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    est = long_form.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).alias("approx_distinct")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double").alias("approx_distinct")
    )


def bad_casts(df: DataFrame, column: str, target: str) -> DataFrame:
    """(value, rows) of non-null values of `column` that do not convert to `target`.

    `target` is a Spark type name, or "date" for the date texts, which are
    read as Silver reads them. Nothing fails; the values are listed.
    """
    col = F.col(column)
    converted = read_day(col) if target == "date" else col.try_cast(target)
    return (
        df.filter(col.isNotNull() & converted.isNull())
        .groupBy(col.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unshipped_tokens(df: DataFrame) -> DataFrame:
    """How unshipped sales spell their ship date, NULL included."""
    return (
        df.filter(is_unshipped(F.col("ship_date")))
        .groupBy(F.col("ship_date").alias("ship_date_text"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def find_duplicate_sales(silver: DataFrame) -> DataFrame:
    """Groups sharing customer, product, purchase day and price (2+ rows)."""
    keys = [
        "customer_contact_number", "pc_make", "pc_model", "storage_type",
        "storage_capacity", "ram", "purchase_date", "sale_price",
    ]
    return (
        repeat_candidates(silver.select(*keys), keys).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter("row_count > 1")
    )


def customer_contact_conflicts(df: DataFrame) -> DataFrame:
    """Contact numbers carrying two or more (name, surname, email) identities.

    Identities are first made distinct per contact number (a hash aggregate
    that collapses the walk-in customer's many rows map-side); the rows per
    number are counted in the same pass and carried along.
    """
    ident = ["customer_name", "customer_surname", "customer_email_address"]
    rows = df.filter(F.col("customer_contact_number").isNotNull())
    per_identity = rows.groupBy("customer_contact_number", *ident).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_identity.groupBy("customer_contact_number")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("row_count"))
        .filter("variants > 1")
        .select("customer_contact_number", F.col("variants").cast("long"), F.col("row_count").cast("long"))
    )


# Entities whose one attribute varies per sale: (entity, key, attribute).
UNSTABLE_ENTITIES = [
    ("location", ["continent", "country_or_state", "province_or_city", "shop_name"], "shop_age"),
    ("product", ["pc_make", "pc_model", "storage_type", "storage_capacity", "ram"], "pc_market_price"),
    ("employee", ["sales_person_name", "sales_person_department"], "total_sales_per_employee"),
]


def find_unstable_attributes(df: DataFrame) -> DataFrame:
    """Natural keys whose attribute takes two or more distinct non-null values."""
    parts = []
    for entity, key, attr in UNSTABLE_ENTITIES:
        present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
        per_value = present.filter(F.col(attr).isNotNull()).groupBy(*key, attr).count()
        per_key = per_value.groupBy(*key).agg(
            F.count(F.lit(1)).alias("variants"),
            F.min(attr).cast("decimal(20,2)").alias("min_value"),
            F.max(attr).cast("decimal(20,2)").alias("max_value"),
        )
        parts.append(
            per_key.filter("variants > 1").select(
                F.lit(entity).alias("entity"),
                join_key_text(key).alias("natural_key"),
                F.col("variants").cast("long"),
                "min_value",
                "max_value",
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
