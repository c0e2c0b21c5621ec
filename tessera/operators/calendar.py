"""The calendar dimension: bounds, day spine, attributes, insert-only extension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import calendar_columns


def date_bounds(silver: DataFrame) -> DataFrame:
    """One row: earliest and latest day among purchase and non-null ship dates.

    A single aggregate over both columns; NULLs are ignored, so unshipped
    sales do not count and both bounds are NULL when there is no date.
    """
    return silver.agg(
        F.least(F.min("purchase_date"), F.min("ship_date")).alias("start_date"),
        F.greatest(F.max("purchase_date"), F.max("ship_date")).alias("end_date"),
    )


def days_between(bounds: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Every day from start_date to end_date, both included (per group row)."""
    group = list(group or [])
    return bounds.filter(F.col("start_date").isNotNull()).select(
        *group, F.explode(F.sequence("start_date", "end_date")).alias("day")
    )


def calendar_rows(days: DataFrame) -> DataFrame:
    return days.select(*calendar_columns(F.col("day")))


def build_dim_date(silver: DataFrame) -> DataFrame:
    """A gap-free calendar over the Silver date range."""
    return calendar_rows(days_between(date_bounds(silver)))


def batch_bounds(rows: DataFrame, batch_col: str = "batch_order") -> DataFrame:
    """Each batch's own date range, one row per batch."""
    return rows.groupBy(batch_col).agg(
        F.least(F.min("purchase_date"), F.min("ship_date")).alias("start_date"),
        F.greatest(F.max("purchase_date"), F.max("ship_date")).alias("end_date"),
    )


def missing_days(calendar: DataFrame, rows: DataFrame, batch_col: str = "batch_order") -> DataFrame:
    """Calendar rows for the days of any batch's range that the calendar lacks, with the first such batch.

    Days outside every batch's range are not added, so older holes stay.
    The spine is as small as the ranges (days, not sales).
    """
    days = days_between(batch_bounds(rows, batch_col), [batch_col]).groupBy("day").agg(F.min(batch_col).alias(batch_col))
    new = days.select(*calendar_columns(F.col("day")), batch_col)
    return new.join(calendar.select("date_id"), "date_id", "left_anti")


def merge_dim_date(calendar: DataFrame, rows: DataFrame, batch_col: str = "batch_order") -> DataFrame:
    return calendar.unionByName(missing_days(calendar, rows, batch_col).drop(batch_col))
