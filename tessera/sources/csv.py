"""Landing a flat sales sheet delivered as one CSV file (or a folder of them).

The sheet's 29 columns are bound by position (the export's header text is
not trusted); doubled quotes inside quoted fields are read as one, an empty
field is NULL, and a malformed record fails the read. Dates stay text: the
Silver reload types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import DEFAULTED_AMOUNTS, MONEY, SHEET_COLUMNS, SHEET_SCHEMA
from tessera.sources.store import TableStore

BRONZE = "sheet"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sheet as Bronze rows, columns in source order with Bronze types."""
    return (
        spark.read.schema(SHEET_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_sales_csv(df: DataFrame, path: str) -> None:
    """Export Bronze rows as CSV, keeping leading and trailing spaces."""
    (
        df.select(*SHEET_COLUMNS)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def bronze_from_csv(spark: SparkSession, path: str, store: TableStore) -> DataFrame:
    """Land the CSV unchanged as the store's Bronze table; returns it."""
    segment = store.write_segment(BRONZE, read_sales_csv(spark, path))
    pub = store.publish(replace={BRONZE: [segment]})
    return store.read(BRONZE, SHEET_SCHEMA, pub)


def apply_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Add absent amount columns as 0.00; a present column is left as is.

    A NULL in a present column is not replaced: the warehouse's not-null
    rule must see it.
    """
    defaults = defaults or {c: 0 for c in DEFAULTED_AMOUNTS}
    missing = {c: F.lit(v).cast(MONEY) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df
