"""A corrected copy of a published warehouse.

Shops that differ only in letter case or trailing spaces become one, sales
loaded twice are removed, sales whose keys name nothing are set aside with
the failing role, and the calendar is completed. The source tables stay as
they are; the corrected tables are checked and published together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import real_day
from tessera.functions.text import fold
from tessera.operators import calendar as cal
from tessera.operators.checks import foreign_key_orphans, repeated_keys
from tessera.operators.dimensions import LOCATION
from tessera.plans.warehouse import ENTITY, FK_ROLES, PUBLISHED_NAMES, ROLES, SCHEMAS, Warehouse, read_store
from tessera.schemas import FACT_COLUMNS
from tessera.sources.store import TableStore

SET_ASIDE = "quarantined_sales"


class RepairFailed(RuntimeError):
    """The corrected tables still break a key rule; nothing was published."""


def merged_shops(location: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shops that stay, and (location_id, kept_id) of those merged into them."""
    folded = [f"_{c}" for c in LOCATION.natural_key]
    keyed = location.withColumns({f"_{c}": fold(F.col(c)) for c in LOCATION.natural_key})
    kept = keyed.groupBy(*folded).agg(F.min(F.struct(*LOCATION.columns)).alias("shop"))
    ids = kept.select(*folded, F.col("shop.location_id").alias("kept_id"))
    moved = keyed.join(ids, folded).filter("location_id != kept_id").select("location_id", "kept_id")
    return kept.select("shop.*"), moved


def without_repeats(fact: DataFrame) -> DataFrame:
    """Of sales equal in every column but sale_id, the one with the smallest."""
    values = [c for c in FACT_COLUMNS if c != "sale_id"]
    return fact.groupBy(*values).agg(F.min("sale_id").alias("sale_id")).select(*FACT_COLUMNS)


def unknown_members(sales: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension, the distinct keys of the sales that it lacks."""
    return {
        role: sales.select(dim.key).distinct().join(dims[role].select(dim.key), dim.key, "left_anti")
        for role, dim in ENTITY.items()
    }


def with_failing_role(fact: DataFrame, unknown: dict[str, DataFrame]) -> DataFrame:
    """Add `failing_role`: the first key that names no member or no day, else NULL."""
    failing = []
    for role, dim in ENTITY.items():
        fact = fact.join(unknown[role].withColumn(f"_no_{role}", F.lit(True)), dim.key, "left")
        failing.append(F.when(F.col(dim.key).isNull() | F.col(f"_no_{role}"), F.lit(role)))
    shipped = F.col("ship_date_id")
    failing.append(F.when(real_day(F.col("purchase_date_id")).isNull(), F.lit("purchase_date")))
    failing.append(F.when(shipped.isNotNull() & real_day(shipped).isNull(), F.lit("ship_date")))
    return fact.select(*FACT_COLUMNS, F.coalesce(*failing).alias("failing_role"))


def whole_calendar(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest that the calendar or a sale names."""
    bounds = lambda df, *keys: df.agg(
        F.least(*[F.min(real_day(F.col(k))) for k in keys], F.lit(None)).alias("start_date"),
        F.greatest(*[F.max(real_day(F.col(k))) for k in keys], F.lit(None)).alias("end_date"),
    )
    both = bounds(calendar, "date_id").unionByName(bounds(fact, "purchase_date_id", "ship_date_id"))
    return cal.calendar_rows(
        cal.days_between(both.agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")))
    )


def repair_warehouse(wh: Warehouse, store: TableStore, names: dict[str, str] = PUBLISHED_NAMES) -> Warehouse:
    """Write the corrected tables and the sales set aside to `store`; returns the tables."""
    shops, moved = merged_shops(wh.location)
    location_id = F.coalesce("kept_id", "location_id").alias("location_id")
    sales = wh.fact.join(moved, "location_id", "left").select(
        *[location_id if c == "location_id" else F.col(c) for c in FACT_COLUMNS]
    )
    unknown = unknown_members(sales, wh.dims() | {"location": shops})
    judged = with_failing_role(without_repeats(sales), unknown).checkpoint(eager=True)
    kept = judged.filter("failing_role IS NULL").select(*FACT_COLUMNS)
    corrected = {role: wh.table(role) for role in ROLES} | {
        "location": shops, "fact": kept, "calendar": whole_calendar(wh.calendar, kept),
    }
    paths = {
        role: store.write_segment(names[role], df.select(*SCHEMAS[role].names)) for role, df in corrected.items()
    }
    set_aside = store.write_segment(SET_ASIDE, judged.filter("failing_role IS NOT NULL"))
    stored = {role: store.spark.read.schema(SCHEMAS[role]).parquet(path) for role, path in paths.items()}
    repeated = reduce(
        lambda a, b: a.unionByName(b),
        [repeated_keys(df, names[role], [SCHEMAS[role].names[0]]) for role, df in stored.items()],
    ).limit(5).collect()
    roles = [(name, fk, stored[dim], pk) for name, fk, dim, pk in FK_ROLES]
    orphans = foreign_key_orphans(stored["fact"], roles).filter("orphans > 0").collect()
    if repeated or orphans:
        raise RepairFailed(f"corrected tables break key rules: {[r.asDict() for r in repeated + orphans]}")
    pub = store.publish(replace={names[r]: [p] for r, p in paths.items()} | {SET_ASIDE: [set_aside]})
    return read_store(store, names, pub)
