"""Bronze to Silver: typed dates, unshipped sentinels, the load stamp.

One narrow projection, no shuffle. Every other column passes unchanged:
no trimming, case change or defaulting. An unreadable date raises inside
the same pass (`raise_error`), so a bad sheet fails the write and nothing
is published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import bad_purchase_text, bad_ship_text, read_day, ship_day
from tessera.schemas import SHEET_COLUMNS


def load_stamp(ts: dt.datetime | None = None) -> Column:
    """The job's start as a zone-free timestamp literal shared by all rows."""
    ts = ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def typed_dates(df: DataFrame, strict: bool = True) -> DataFrame:
    """Replace the two date texts by days; with `strict`, a bad text raises."""
    p, s = F.col("purchase_date"), F.col("ship_date")
    purchase = read_day(p)
    ship = ship_day(s)
    if strict:
        purchase = F.when(
            bad_purchase_text(p),
            F.raise_error(F.concat(F.lit("unreadable purchase_date: "), p)),
        ).otherwise(purchase)
        ship = F.when(
            bad_ship_text(s), F.raise_error(F.concat(F.lit("unreadable ship_date: "), s))
        ).otherwise(ship)
    return df.withColumns({"purchase_date": purchase, "ship_date": ship})


def silver_clean(bronze: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """One Silver row per Bronze row, repeats kept, with the load stamp."""
    typed = typed_dates(bronze.select(*SHEET_COLUMNS))
    return typed.withColumn("load_date_time", load_stamp(load_ts))
