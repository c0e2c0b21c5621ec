"""Incremental loads of delivered extract files into the published warehouse.

Deliveries (file_name, received_at) are batches applied in order of
received_at, then file_name; a redelivered file is a batch of its own, as
there is no replay guard. For each batch: its missing calendar days, its
new members, then its sales. Because members never change once added,
the whole sequence is computed set-based for any number of pending
batches at once (see `tessera.operators.merge`). It is published as one step,
or in steps of a few deliveries, each with its part of the load record, which
names every delivery applied.

A restart reads the record, skips the deliveries it names and applies the
rest, so a stop at any point ends, after the restart, in the same
warehouse and record as an uninterrupted run: a publication is all or
nothing and the record is part of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import calendar as cal
from tessera.operators.checks import foreign_key_orphans, repeated_keys
from tessera.operators.dimensions import CUSTOMER, ENTITY_DIMENSIONS, LoadConflict, first_identities
from tessera.operators.facts import append_rows
from tessera.operators.merge import BATCH, first_conflict_batch, keyed_new_members, next_key, unseen_members
from tessera.operators.validate import silver_reason, valid_rows
from tessera.plans.warehouse import (
    ENTITY, FK_ROLES, PUBLISHED_NAMES, ROLES, SCHEMAS, UNIQUE_KEYS, read_store, required,
)
from tessera.schemas import LANDED_SCHEMA
from tessera.sources.extract import parse_deliveries
from tessera.sources.store import Publication, TableStore

LOAD_RECORD = "load_record"
LANDING = "extract_landing"
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("data_lines", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("batch_order", T.IntegerType()),
    ]
)
# Every data line with both stages' verdicts (see `classify_lines`).
LANDING_SCHEMA = T.StructType(
    list(LANDED_SCHEMA.fields)
    + [
        T.StructField("line", T.StringType()),
        T.StructField("bronze_reason", T.StringType()),
        T.StructField("silver_reason", T.StringType()),
    ]
)


def deliveries(lines: DataFrame) -> DataFrame:
    """(file_name, received_at, data_lines, batch_order), one row per delivery.

    The order is a dense rank over the delivery table, which has one row
    per delivered file (bounded by the number of files, not their size).
    """
    per = lines.groupBy("file_name", "received_at").agg(
        F.count_if(F.col("line_no") > 1).cast("long").alias("data_lines")
    )
    order = F.row_number().over(Window.orderBy("received_at", "file_name"))
    return per.withColumn(BATCH, order.cast("int"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line, typed as landed, with its bronze and silver verdicts."""
    parsed = parse_deliveries(lines).withColumnRenamed("reason", "bronze_reason")
    verdict = F.when(F.col("bronze_reason").isNull(), silver_reason())
    return parsed.withColumn("silver_reason", verdict).select(*LANDING_SCHEMA.names)


def landed_rows(classified: DataFrame) -> DataFrame:
    """The Bronze staging rows: lines that parsed, text untrimmed, dates as text."""
    return classified.filter(F.col("bronze_reason").isNull()).select(*LANDED_SCHEMA.names)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.filter(
        F.col("bronze_reason").isNotNull() | F.col("silver_reason").isNotNull()
    ).select(
        "source_file", "received_at", "source_line", "line",
        F.coalesce("bronze_reason", "silver_reason").alias("reason"),
    )


def silver_rows(classified: DataFrame) -> DataFrame:
    """Valid rows with typed dates (the extract's Silver)."""
    ok = classified.filter(F.col("bronze_reason").isNull() & F.col("silver_reason").isNull())
    return valid_rows(ok.select(*LANDED_SCHEMA.names))


def with_batches(rows: DataFrame, delivery_table: DataFrame) -> DataFrame:
    d = delivery_table.select(
        F.col("file_name").alias("source_file"), "received_at", BATCH
    )
    return rows.join(d, ["source_file", "received_at"], "inner")


NEXT_KEYS = "next_keys"
STEP = "publication_step"
_KEYS = {"location": "location_id", "customer": "customer_id", "product": "product_id",
         "employee": "employee_id", "fact": "sale_id"}


def ensure_published(
    store: TableStore, initial: dict[str, list[str]], names: dict[str, str] = PUBLISHED_NAMES
) -> Publication:
    """Publish the starting warehouse by reference if the store is empty.

    The next free surrogate key of each table is found once here (one
    aggregate per table) and then carried in the store's metadata, so later
    loads never rescan a table to continue its keys.
    """
    pub = store.current()
    if pub.version == 0:
        spark = store.spark
        parts = [
            spark.read.parquet(*initial[names[role]]).agg(
                F.lit(names[role]).alias("t"), F.max(key).cast("long").alias("m")
            )
            for role, key in _KEYS.items()
        ]
        tops = reduce(lambda a, b: a.unionByName(b), parts).collect()
        next_keys = {r["t"]: int(r["m"] or 0) + 1 for r in tops}
        pub = store.publish(replace=initial, meta={NEXT_KEYS: next_keys})
    return pub


def load_deliveries(
    store: TableStore,
    lines: DataFrame,
    names: dict[str, str] = PUBLISHED_NAMES,
    chunk: int | None = None,
    on_published: Callable[[Publication], None] | None = None,
    first_identity: bool = False,
) -> Publication:
    """Apply every delivery the load record does not name yet.

    `chunk` caps how many deliveries one publication applies (all pending
    ones when None). `on_published` is called after each publication.
    Raises LoadConflict, after publishing the batches before it, when a
    batch brings two identities for one new contact number; with
    `first_identity`, the one on the lowest line counts instead.
    """
    pub = store.current()
    recorded = store.read(LOAD_RECORD, RECORD_SCHEMA, pub)
    done = recorded.count()
    pending = deliveries(lines).join(
        recorded.select("file_name", "received_at"), ["file_name", "received_at"], "left_anti"
    )
    order = F.row_number().over(Window.orderBy("received_at", "file_name"))
    pending = pending.withColumn(BATCH, (order + F.lit(done)).cast("int")).checkpoint(eager=True)
    if pending.isEmpty():
        return pub
    step = F.lit(1) if chunk is None else F.ceil((F.col(BATCH) - done) / chunk).cast("int")
    steps, conflict = _prepared(store, pub, lines, pending, names, first_identity, step, chunk is not None)
    for append, next_keys in steps:
        pub = store.publish(append=append, expected_version=pub.version, meta={NEXT_KEYS: next_keys})
        if on_published is not None:
            on_published(pub)
    if conflict is not None:
        raise LoadConflict(
            f"delivery batch {conflict} brings two identities for one new contact number; "
            f"batches before it are published"
        )
    return pub


def _prepared(
    store: TableStore,
    pub: Publication,
    lines: DataFrame,
    pending: DataFrame,
    names: dict[str, str],
    first_identity: bool,
    step: Column,
    several: bool,
) -> tuple[list[tuple[dict[str, list[str]], dict[str, int]]], int | None]:
    """Write all pending deliveries' rows; the new segments and next free keys of each publication, in order.

    `step` numbers the publications by batch; rows are written apart by it if
    there are `several`. Also returns the first batch in conflict, if any;
    it and the later ones are left out.
    """
    spark = store.spark
    wh = read_store(store, names, pub)
    next_keys = dict(pub.meta.get(NEXT_KEYS) or {})
    written: dict[str, dict[int, str]] = {}

    def start_of(role: str) -> int:
        name = names[role]
        if name not in next_keys:
            next_keys[name] = next_key(wh.table(role), _KEYS[role])
        return next_keys[name]

    def write(name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """The rows as stored, with their step."""
        if not several:
            written[name] = {1: store.write_segment(name, rows.select(*schema.names))}
            return spark.read.schema(schema).parquet(written[name][1]).withColumn(STEP, F.lit(1))
        path, written[name] = store.write_segments(name, rows.withColumn(STEP, step).select(*schema.names, STEP), STEP)
        return spark.read.schema(T.StructType([*schema.fields, T.StructField(STEP, T.IntegerType())])).parquet(path)

    def write_landing(rows: DataFrame) -> DataFrame:
        return write(LANDING, with_batches(rows, pending), LANDING_SCHEMA).select(*LANDING_SCHEMA.names)

    batch_lines = lines.join(
        pending.select("file_name", "received_at"), ["file_name", "received_at"], "left_semi"
    )
    classified = write_landing(classify_lines(batch_lines))
    valid = with_batches(silver_rows(classified), pending)

    customers = first_identities(valid, ["source_line"], [BATCH]) if first_identity else valid
    unseen = {CUSTOMER.entity: unseen_members(CUSTOMER, wh.customer, customers).checkpoint(eager=True)}
    conflict = first_conflict_batch(CUSTOMER, unseen[CUSTOMER.entity])
    if conflict is not None:
        valid = valid.filter(F.col(BATCH) < conflict)
        pending = pending.filter(F.col(BATCH) < conflict)
        unseen[CUSTOMER.entity] = unseen[CUSTOMER.entity].filter(F.col(BATCH) < conflict)
        if pending.isEmpty():
            return [], conflict
        classified = write_landing(classified)

    new_dims: dict[str, DataFrame] = {}
    for dim in ENTITY_DIMENSIONS:
        role = dim.entity
        fresh = unseen.get(role)
        if fresh is None:
            fresh = unseen_members(dim, wh.table(role), valid)
        new_dims[role] = write(names[role], keyed_new_members(dim, fresh, start_of(role)), SCHEMAS[role])
    days = write(names["calendar"], cal.missing_days(wh.calendar, valid), SCHEMAS["calendar"])

    merged = {
        role: wh.table(role).select(*SCHEMAS[role].names).unionByName(new_dims[role].drop(STEP))
        for role in ENTITY
    }
    stored_fact = write(names["fact"], append_rows(valid, merged, start_of("fact")), SCHEMAS["fact"])
    checked = stored_fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required("fact")]).first()
    missing = {c: checked[c] for c in required("fact") if checked[c]}
    if missing:
        raise LoadConflict(f"new sales miss required values: {missing}")
    members = merged | {"calendar": wh.calendar.select("date_id").unionByName(days.select("date_id"))}
    keyed = new_dims | {"fact": stored_fact}
    _check_new_rows(keyed | {"calendar": days}, members, names)

    loaded = (
        valid.groupBy(F.col("source_file").alias("file_name"), "received_at")
        .agg(F.count(F.lit(1)).cast("long").alias("loaded_rows"))
    )
    rejected = (
        quarantine_rows(classified)
        .groupBy(F.col("source_file").alias("file_name"), "received_at")
        .agg(F.count(F.lit(1)).cast("long").alias("quarantined_rows"))
    )
    record = (
        pending.join(loaded, ["file_name", "received_at"], "left")
        .join(rejected, ["file_name", "received_at"], "left")
        .select(
            "file_name", "received_at", "data_lines",
            F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
            F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
            F.col(BATCH).cast("int").alias("batch_order"),
        )
    )
    write(LOAD_RECORD, record, RECORD_SCHEMA)

    added = reduce(
        lambda a, b: a.unionByName(b),
        [df.groupBy(STEP).agg(F.lit(names[role]).alias("t"), F.count(F.lit(1)).alias("n")) for role, df in keyed.items()],
    )
    rows_added = {(r["t"], r[STEP]): r["n"] for r in added.collect()}
    steps = []
    layouts = {names[role]: SCHEMAS[role] for role in ROLES} | {LANDING: LANDING_SCHEMA}
    for number in sorted(written[LOAD_RECORD]):
        for name, schema in layouts.items():  # each publication adds a segment to every table, if need be an empty one
            if number not in written[name]:
                written[name][number] = store.write_segment(name, spark.createDataFrame([], schema))
        next_keys = {name: key + rows_added.get((name, number), 0) for name, key in next_keys.items()}
        steps.append(({name: [paths[number]] for name, paths in written.items()}, next_keys))
    return steps, conflict


def _check_new_rows(new: dict[str, DataFrame], members: dict[str, DataFrame], names: dict[str, str]) -> None:
    """Refuse new rows that share a key, and new sales whose keys name no member."""
    repeated = reduce(
        lambda a, b: a.unionByName(b),
        [repeated_keys(df, names[role], key) for role, df in new.items() for key in UNIQUE_KEYS[role]],
    ).limit(5).collect()
    if repeated:
        raise LoadConflict(f"new rows share keys: {[r.asDict() for r in repeated]}")
    roles = [(role, fk, members[dim], pk) for role, fk, dim, pk in FK_ROLES]
    orphans = foreign_key_orphans(new["fact"], roles).filter("orphans > 0").collect()
    if orphans:
        raise LoadConflict(f"new sales name no member: {[r.asDict() for r in orphans]}")


def warehouse_counts(store: TableStore, names: dict[str, str] = PUBLISHED_NAMES, pub=None) -> DataFrame:
    """(check_name, total_rows, null_ship_date_id) per warehouse table."""
    wh = read_store(store, names, pub)
    parts = []
    for role in ROLES:
        null_ship = F.count_if(F.col("ship_date_id").isNull()) if role == "fact" else F.lit(None)
        parts.append(
            wh.table(role).agg(
                F.lit(names[role]).alias("check_name"),
                F.count(F.lit(1)).alias("total_rows"),
                null_ship.cast("long").alias("null_ship_date_id"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
