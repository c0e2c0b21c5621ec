"""Sheet to Silver to Gold: the repeatable full refresh.

Silver is written and published on its own (the Silver reload). The Gold
refresh then builds the five dimensions from the published Silver, writes
each, builds the fact against the stored dimensions, checks all six
tables, and publishes them in one step. Until that step nothing is
visible: a failed check, a key conflict or an unreadable date leaves the
previous publication readable and unchanged.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import calendar as cal
from tessera.operators.checks import foreign_key_orphans, null_counts, repeated_keys
from tessera.operators.clean import silver_clean
from tessera.operators.dimensions import build_dimension
from tessera.operators.facts import build_fact
from tessera.plans.incremental import LANDING, LOAD_RECORD, NEXT_KEYS
from tessera.plans.warehouse import (
    ENTITY, FK_ROLES, GOLD_LABELS, GOLD_NAMES, ROLES, SCHEMAS, UNIQUE_KEYS, read_store, required,
)
from tessera.schemas import SHEET_COLUMNS, SILVER_SCHEMA
from tessera.sources.store import TableStore

SILVER = "silver"


class CheckFailed(RuntimeError):
    """A table broke a warehouse rule; nothing was published."""


def silver_reload(bronze: DataFrame, store: TableStore, load_ts: dt.datetime | None = None) -> DataFrame:
    """Replace Silver as a whole: write a new segment, then publish it.

    A bad date raises during the write, before publishing, so the previous
    Silver stays as it was. Returns the published Silver.
    """
    path = store.write_segment(SILVER, silver_clean(bronze.select(*SHEET_COLUMNS), load_ts))
    pub = store.publish(replace={SILVER: [path]})
    return store.read(SILVER, SILVER_SCHEMA, pub)


def _check_gold(gold_paths: dict[str, str], store: TableStore) -> None:
    spark = store.spark
    tables = {role: spark.read.schema(SCHEMAS[role]).parquet(gold_paths[role]) for role in ROLES}
    nulls = reduce(
        lambda a, b: a.unionByName(b),
        [null_counts(tables[r], GOLD_NAMES[r], required(r)) for r in ROLES],
    ).filter("null_rows > 0")
    bad = nulls.limit(5).collect()
    if bad:
        raise CheckFailed(f"required columns hold NULL: {[r.asDict() for r in bad]}")
    roles = [(name, fk, tables[dim], pk) for name, fk, dim, pk in FK_ROLES]
    orphans = foreign_key_orphans(tables["fact"], roles).filter("orphans > 0").collect()
    if orphans:
        raise CheckFailed(f"fact keys name no member: {[r.asDict() for r in orphans]}")
    repeated = reduce(
        lambda a, b: a.unionByName(b),
        [repeated_keys(tables[r], GOLD_NAMES[r], key) for r in ROLES for key in UNIQUE_KEYS[r]],
    ).limit(5).collect()
    if repeated:
        raise CheckFailed(f"keys are held by several rows: {[r.asDict() for r in repeated]}")
    # No key repeats, so count and range say whether the keys are 1..n.
    ranges = reduce(
        lambda x, y: x.unionByName(y),
        [
            tables[role].agg(
                F.lit(role).alias("role"),
                F.count(F.lit(1)).alias("n"),
                F.min(SCHEMAS[role].fields[0].name).cast("long").alias("lo"),
                F.max(SCHEMAS[role].fields[0].name).cast("long").alias("hi"),
            )
            for role in ROLES
            if role != "calendar"
        ],
    )
    for row in ranges.collect():
        if row["n"] and (row["lo"] != 1 or row["hi"] != row["n"]):
            raise CheckFailed(f"{GOLD_NAMES[row['role']]}: surrogate keys are not 1..n")


def gold_full_refresh(
    silver: DataFrame, store: TableStore, silver_is_stable: bool = False, first_by: list[str] | None = None
) -> DataFrame:
    """Rebuild all six Gold tables from Silver and publish them together.

    Deliveries applied to the earlier tables are forgotten with them, so the
    next incremental load applies them again. `first_by` settles contact
    numbers of several identities (see `build_dimension`).

    Sale ids are assigned on the keyed sales once they are written, by file
    and row. `silver_is_stable=True` skips that extra write where the split
    sizes of Silver's files are pinned; Spark otherwise sizes them by the
    cluster's current core count when the input is small, so executors lost
    or added between counting and numbering could change the partitions.
    Returns (check_name, total_rows, null_ship_date_id) read back from the
    new publication.
    """
    paths: dict[str, str] = {}
    for role, dim in ENTITY.items():
        paths[role] = store.write_segment(GOLD_NAMES[role], build_dimension(dim, silver, first_by))
    paths["calendar"] = store.write_segment(GOLD_NAMES["calendar"], cal.build_dim_date(silver))
    spark = store.spark
    dims = {role: spark.read.schema(SCHEMAS[role]).parquet(paths[role]) for role in ENTITY}
    fact = build_fact(silver, dims, stable=silver_is_stable)
    paths["fact"] = store.write_segment(GOLD_NAMES["fact"], fact)
    _check_gold(paths, store)
    applied = {name: [] for name in (LOAD_RECORD, LANDING) if store.has(name)}
    pub = store.publish(replace={GOLD_NAMES[r]: [paths[r]] for r in ROLES} | applied, meta={NEXT_KEYS: {}})
    return gold_counts(store, pub)


def gold_counts(store: TableStore, publication=None) -> DataFrame:
    wh = read_store(store, GOLD_NAMES, publication)
    parts = []
    for role in ROLES:
        df = wh.table(role)
        null_ship = (
            F.count_if(F.col("ship_date_id").isNull()) if role == "fact" else F.lit(None)
        ).cast("long")
        parts.append(
            df.agg(
                F.lit(GOLD_LABELS[role]).alias("check_name"),
                F.count(F.lit(1)).alias("total_rows"),
                null_ship.alias("null_ship_date_id"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def refresh_from_sheet(
    spark: SparkSession, sheet: DataFrame, root: str, load_ts: dt.datetime | None = None
) -> TableStore:
    """Silver reload then Gold refresh into the store at `root`."""
    store = TableStore(spark, root)
    silver = silver_reload(sheet, store, load_ts)
    gold_full_refresh(silver, store)
    return store


def ensure_tables(store: TableStore) -> None:
    """Create Silver and the six Gold tables, empty, where missing; data stays."""
    current = store.current().tables
    missing = {name: [] for name in [SILVER, *GOLD_NAMES.values()] if name not in current}
    if missing:
        store.publish(replace=missing)


def clear_warehouse(store: TableStore, names: dict[str, str] = GOLD_NAMES) -> DataFrame:
    """Empty the fact and the five dimensions in one publication; keys and deliveries start afresh.

    The segments stay on disk (nothing is deleted); they are just no longer
    published. Returns removed_rows, total_rows and next_key per table, the
    last two read back from the new publication.
    """
    before = read_store(store, names)
    parts = [before.table(r).agg(F.lit(r).alias("role"), F.count(F.lit(1)).alias("n")) for r in ROLES]
    removed = {row.role: row.n for row in reduce(lambda a, b: a.unionByName(b), parts).collect()}
    applied = {name: [] for name in (LOAD_RECORD, LANDING) if store.has(name)}
    pub = store.publish(
        replace={names[r]: [] for r in ROLES} | applied, meta={NEXT_KEYS: {names[r]: 1 for r in ROLES if r != "calendar"}}
    )
    after = read_store(store, names, pub)
    return reduce(lambda a, b: a.unionByName(b), [
        after.table(r).agg(
            F.lit(names[r]).alias("table_name"), F.lit(removed[r]).cast("long").alias("removed_rows"),
            F.count(F.lit(1)).alias("total_rows"), F.lit(pub.meta[NEXT_KEYS].get(names[r])).cast("long").alias("next_key"),
        )
        for r in ROLES
    ])
