"""CSV landing round trip, table creation, clearing, defaults and dense keys."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fixture import five_rows, sheet_dir
from tessera.operators.keys import assign_dense_keys
from tessera.plans.full_refresh import SILVER, clear_warehouse, ensure_tables, gold_full_refresh, silver_reload
from tessera.plans.warehouse import GOLD_NAMES, SCHEMAS
from tessera.schemas import SHEET_COLUMNS, SILVER_SCHEMA
from tessera.sources.csv import apply_defaults, bronze_from_csv, write_sales_csv
from tessera.sources.store import TableStore
from tessera.sources.tables import read_sheet


def test_csv_round_trip_keeps_padding_and_quotes(spark):
    rows = five_rows()
    rows[0]["shop_name"] = 'Shop "Quoted", Ltd'
    folder = sheet_dir(spark, rows)
    sheet = read_sheet(spark, folder)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sheet_csv"
    write_sales_csv(sheet, out)
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    back = bronze_from_csv(spark, out, store)
    key = lambda r: r["purchase_date"]
    got = sorted((tuple(r[c] for c in SHEET_COLUMNS) for r in back.collect()), key=str)
    want = sorted((tuple(r[c] for c in SHEET_COLUMNS) for r in sheet.collect()), key=str)
    # An empty ship date comes back as NULL; both mean "not shipped".
    norm = lambda t: tuple(None if v == "" else v for v in t)
    assert [norm(t) for t in got] == [norm(t) for t in want]
    assert any(r["ship_date"] == " N/A " for r in back.collect())


def test_ensure_tables_and_clear(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    ensure_tables(store)
    assert store.read(GOLD_NAMES["fact"], SCHEMAS["fact"]).count() == 0
    folder = sheet_dir(spark, five_rows())
    silver = silver_reload(read_sheet(spark, folder), store)
    gold_full_refresh(silver, store)
    ensure_tables(store)  # existing data stays
    assert store.read(GOLD_NAMES["fact"], SCHEMAS["fact"]).count() == 5
    clear_warehouse(store)
    assert store.read(GOLD_NAMES["fact"], SCHEMAS["fact"]).count() == 0
    assert store.read(SILVER, SILVER_SCHEMA).count() == 5


def test_failed_refresh_leaves_previous_gold(spark):
    from tessera.operators.dimensions import LoadConflict

    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    good = sheet_dir(spark, five_rows())
    gold_full_refresh(silver_reload(read_sheet(spark, good), store), store)
    before, facts = store.current().version, store.current().tables[GOLD_NAMES["fact"]]
    bad_rows = five_rows()
    bad_rows[2]["customer_surname"] = "Other"  # two identities on one contact number (made up)
    bad = sheet_dir(spark, bad_rows)
    silver = silver_reload(read_sheet(spark, bad), store)
    with pytest.raises(LoadConflict):
        gold_full_refresh(silver, store)
    assert store.current().tables[GOLD_NAMES["fact"]] == facts
    assert store.current().version == before + 1  # only the Silver reload was published
    assert store.read(GOLD_NAMES["customer"], SCHEMAS["customer"]).count() == 4


def test_stamp_sees_a_rewritten_part_file(spark, scratch):
    from tessera.sources.tables import content_stamp

    spark.range(3).write.parquet(f"{scratch}/t.parquet")
    part = next(Path(f"{scratch}/t.parquet").glob("part-*"))
    before = content_stamp(spark, f"{scratch}/t.parquet")
    os.utime(part, (4_000_000_000, 4_000_000_000))
    assert content_stamp(spark, f"{scratch}/t.parquet") != before


def test_apply_defaults_only_absent_columns(spark):
    df = spark.createDataFrame([(1, None)], "id int, discount_amount decimal(10,2)")
    out = apply_defaults(df).collect()[0]
    assert out["discount_amount"] is None
    assert str(out["finance_amount"]) == "0.00" and str(out["cost_of_repairs"]) == "0.00"


def test_dense_keys_do_not_depend_on_partitioning(spark):
    for parts in (1, 3, 7):
        df = spark.range(0, 1000, numPartitions=parts).withColumnRenamed("id", "v")
        keyed = assign_dense_keys(df, "k", 5).collect()
        assert sorted(r["k"] for r in keyed) == list(range(5, 1005))
        grouped = assign_dense_keys(df.withColumn("g", (F.col("v") * 7) % 5), "k", 1, group_by="g").collect()
        assert sorted(r["k"] for r in grouped) == list(range(1, 1001))
        top = {}
        for r in grouped:
            top[r["g"]] = (min(top.get(r["g"], (10**9, 0))[0], r["k"]), max(top.get(r["g"], (0, 0))[1], r["k"]))
        spans = [top[g] for g in sorted(top)]
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))  # a later group's keys are all larger


def test_bad_casts_lists_values_without_failing(spark):
    from tessera.operators.profile import bad_casts

    df = spark.createDataFrame(
        [("12",), ("1 299,00",), ("unknown",), ("unknown",), (None,), ("2024-02-30 00:00:00.",)], "v string"
    )
    assert {r["value"]: r["rows"] for r in bad_casts(df, "v", "int").collect()} == {
        "1 299,00": 1, "unknown": 2, "2024-02-30 00:00:00.": 1}
    dates = {r["value"] for r in bad_casts(df, "v", "date").collect()}
    assert "2024-02-30 00:00:00." in dates and "12" in dates
