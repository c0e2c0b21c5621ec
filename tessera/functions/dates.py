"""Date text repair, day keys and calendar attributes as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the two accepted date texts: a full stamp and a bare day.
STAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_PATTERN = "yyyy-MM-dd"
# Ship-date texts that mean "not shipped", after trimming spaces.
UNSHIPPED_TOKENS = ["N/A", ""]


def read_day(text: Column) -> Column:
    """The day a date text names, or NULL when it does not read as a real day.

    A 10-character text is read as a bare day; anything else by its first 19
    characters as a full stamp, so the exporter's trailing period and the
    time of day are dropped. Parsing is strict: 2024-02-30 does not read.
    """
    stamp = F.try_to_timestamp(F.substring(text, 1, 19), F.lit(STAMP_PATTERN))
    bare = F.try_to_timestamp(text, F.lit(DAY_PATTERN))
    return F.when(F.length(text) == 10, F.to_date(bare)).otherwise(F.to_date(stamp))


def is_unshipped(ship_text: Column) -> Column:
    """True when a ship-date text is NULL or trims (U+0020) to N/A or nothing."""
    return ship_text.isNull() | F.trim(ship_text).isin(*UNSHIPPED_TOKENS)


def ship_day(ship_text: Column) -> Column:
    """The ship day, NULL for an unshipped sale or an unreadable text."""
    return F.when(~is_unshipped(ship_text), read_day(ship_text))


def bad_purchase_text(text: Column) -> Column:
    return text.isNotNull() & read_day(text).isNull()


def bad_ship_text(text: Column) -> Column:
    return ~is_unshipped(text) & read_day(text).isNull()


def day_key(day: Column) -> Column:
    """The day as the integer yyyyMMdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def real_day(key: Column) -> Column:
    """The day that a yyyyMMdd key names, or NULL where there is no such day."""
    text = F.lpad(key.cast("string"), 8, "0")
    day = F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))
    return F.when(day_key(day) == key, day)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """The calendar row of a day: key, date and its named parts (English names)."""
    return {
        "date_id": day_key(day),
        "full_date": day,
        "day_of_month": F.dayofmonth(day).cast("tinyint"),
        "month_number": F.month(day).cast("tinyint"),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day).cast("tinyint"),
        "year": F.year(day).cast("smallint"),
        "weekday_name": F.date_format(day, "EEEE"),
    }


def calendar_columns(day: Column) -> list[Column]:
    return [c.alias(n) for n, c in calendar_attributes(day).items()]
