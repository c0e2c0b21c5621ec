"""The five-row sheet through Silver, Gold and the six reports, and its mutations."""

from __future__ import annotations

import decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException

from fixture import five_rows, sheet_dir, variant
from tessera.operators import facts
from tessera.operators.dimensions import LoadConflict, build_dimension
from tessera.plans import sheet_jobs, sheet_profile
from tessera.plans.full_refresh import gold_full_refresh, silver_reload
from tessera.plans.warehouse import GOLD_NAMES, read_store
from tessera.session import work_root
from tessera.sources.store import TableStore
from tessera.sources.tables import read_sheet

D = decimal.Decimal


@pytest.fixture(scope="module")
def base(spark):
    return sheet_dir(spark, five_rows())


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_silver_and_fact_counts(spark, base):
    silver = sheet_jobs.silver_reload_job(spark, base)
    assert silver.count() == 5
    assert silver.filter("ship_date IS NULL").count() == 3
    assert {r["load_date_time"] for r in rows(silver)} and silver.select("load_date_time").distinct().count() == 1
    fact = sheet_jobs.build_fact_sales(spark, base)
    assert fact.count() == 5
    assert fact.filter("ship_date_id IS NULL").count() == 3
    assert sorted(r["sale_id"] for r in rows(fact)) == [1, 2, 3, 4, 5]


def test_sales_are_numbered_without_their_natural_keys(spark, base, monkeypatch):
    numbered, number = [], facts.assign_dense_keys
    monkeypatch.setattr(facts, "assign_dense_keys", lambda df, *args, **kw: numbered.append(df.columns) or number(df, *args, **kw))
    sheet_jobs.gold_full_refresh_job(spark, base)
    assert numbered == [[c for c in facts.FACT_COLUMNS if c != "sale_id"]]


def test_dimensions(spark, base):
    loc = {r["continent"]: r["shop_age"] for r in rows(sheet_jobs.build_dim_location(spark, base))}
    assert loc == {"Africa": 4, "Europe": None}
    assert sheet_jobs.build_dim_customer(spark, base).count() == 4
    prod = {r["storage_type"]: r["pc_market_price"] for r in rows(sheet_jobs.build_dim_product(spark, base))}
    assert prod == {"HDD": D("700.00"), "SSD": D("850.00")}
    emp = rows(sheet_jobs.build_dim_employee(spark, base))
    assert [r["total_sales_per_employee"] for r in emp] == [20]
    cal = sorted(rows(sheet_jobs.build_dim_date(spark, base)), key=lambda r: r["date_id"])
    assert [r["date_id"] for r in cal] == [20240227, 20240228, 20240229, 20240301, 20240302]
    assert cal[2]["month_name"] == "February" and cal[2]["weekday_name"] == "Thursday"
    for dim in (sheet_jobs.build_dim_location, sheet_jobs.build_dim_customer):
        keys = sorted(r[dim(spark, base).columns[0]] for r in rows(dim(spark, base)))
        assert keys == list(range(1, len(keys) + 1))


def test_reports(spark, base):
    i1 = rows(sheet_jobs.sheet_revenue_by_continent(spark, base))
    assert [(r["continent"], r["order_count"], r["total_revenue"], r["avg_order_value"]) for r in i1] == [
        ("Africa", 3, D("500.00"), D("166.666667")),
        ("Europe", 2, D("450.50"), D("225.250000")),
    ]
    i2 = rows(sheet_jobs.sheet_monthly_sales_trend(spark, base))
    assert [(r["year"], r["month_name"], r["order_count"], r["total_revenue"]) for r in i2] == [
        (2024, "February", 3, D("500.00")),
        (2024, "March", 2, D("450.50")),
    ]
    i3 = rows(sheet_jobs.sheet_top_products(spark, base))
    assert [(r["units_sold"], r["total_revenue"]) for r in i3] == [(5, D("950.50"))]
    i4 = rows(sheet_jobs.sheet_revenue_by_department(spark, base))
    assert [(r["order_count"], r["total_revenue"]) for r in i4] == [(5, D("950.50"))]
    i5 = {r["shipment_status"]: (r["order_count"], r["total_revenue"])
          for r in rows(sheet_jobs.sheet_shipment_status(spark, base))}
    assert i5 == {"Shipped": (2, D("300.00")), "Not Yet Shipped": (3, D("650.50"))}
    assert rows(sheet_jobs.sheet_avg_days_to_ship(spark, base)) == [{"avg_days_to_ship": 1}]


def test_reconcile_and_counts(spark, base):
    rec = {r["layer"]: (r["total_rows"], r["unshipped"], r["ok"]) for r in rows(sheet_jobs.reconcile_layers(spark, base))}
    assert rec == {"bronze": (5, 3, True), "silver": (5, 3, True), "fact": (5, 3, True)}
    counts = {r["check_name"]: r["total_rows"] for r in rows(sheet_jobs.layer_counts(spark, base))}
    assert counts == {
        "Bronze - StagingSales": 5, "Silver - CleanedSales": 5, "DimLocation": 2, "DimCustomer": 4,
        "DimProduct": 2, "DimEmployee": 1, "DimDate": 5, "FactSales": 5,
    }


@pytest.mark.parametrize("bad", ["2024-02-30 00:00:00.", "2024-02-27 junk", ""])
def test_unreadable_purchase_date_fails_silver(spark, bad):
    folder = sheet_dir(spark, variant(five_rows(), 0, purchase_date=bad))
    with pytest.raises((PySparkException, CapturedException)) as err:
        sheet_jobs.silver_reload_job(spark, folder).collect()
    assert "unreadable purchase_date" in str(err.value)


def test_repeated_row_counts_twice(spark):
    data = five_rows()
    folder = sheet_dir(spark, data + [dict(data[0])])
    assert sheet_jobs.build_fact_sales(spark, folder).count() == 6
    dup = rows(sheet_profile.find_duplicate_sales(spark, folder))
    assert [r["row_count"] for r in dup] == [2]


def test_contact_with_two_identities_fails(spark):
    folder = sheet_dir(spark, variant(five_rows(), 2, customer_surname="Other"))
    with pytest.raises(LoadConflict, match="contact number"):
        sheet_jobs.build_dim_customer(spark, folder)
    conflicts = rows(sheet_profile.customer_contact_conflicts(spark, folder))
    assert [(r["customer_contact_number"], r["variants"], r["row_count"]) for r in conflicts] == [("555-01", 2, 2)]


def test_null_purchase_date_drops_sale_and_is_reported(spark):
    folder = sheet_dir(spark, variant(five_rows(), 4, purchase_date=None))
    assert sheet_jobs.build_fact_sales(spark, folder).count() == 4
    rec = {r["layer"]: r["ok"] for r in rows(sheet_jobs.reconcile_layers(spark, folder))}
    assert rec == {"bronze": True, "silver": True, "fact": False}


def test_null_shop_name_fails(spark):
    folder = sheet_dir(spark, variant(five_rows(), 1, shop_name=None))
    with pytest.raises(LoadConflict):
        sheet_jobs.gold_full_refresh_job(spark, folder).collect()


def test_null_discount_fails_not_defaulted(spark):
    from tessera.plans.full_refresh import CheckFailed

    folder = sheet_dir(spark, variant(five_rows(), 1, discount_amount=None))
    with pytest.raises(CheckFailed, match="discount_amount"):
        sheet_jobs.gold_full_refresh_job(spark, folder).collect()


def test_long_ram_is_a_domain_violation(spark):
    folder = sheet_dir(spark, variant(five_rows(), 0, ram="R" * 21))
    dom = {r["column_name"]: (r["violations"], r["longest"]) for r in rows(sheet_profile.check_domains(spark, folder))}
    assert dom["ram"] == (1, 21)
    assert dom["continent"] == (0, 6)


def test_empty_sheet_gives_empty_gold(spark):
    folder = sheet_dir(spark, [])
    counts = {r["check_name"]: (r["total_rows"], r["null_ship_date_id"])
              for r in rows(sheet_jobs.gold_full_refresh_job(spark, folder))}
    assert counts == {
        "DimLocation": (0, None), "DimCustomer": (0, None), "DimProduct": (0, None),
        "DimEmployee": (0, None), "DimDate": (0, None), "FactSales": (0, 0),
    }
    assert rows(sheet_jobs.sheet_avg_days_to_ship(spark, folder)) == [{"avg_days_to_ship": None}]
    layer = {r["check_name"]: r["total_rows"] for r in rows(sheet_jobs.layer_counts(spark, folder))}
    assert set(layer.values()) == {0}


def test_top_products_ties_break_on_group_columns(spark):
    data = []
    for i in range(11):
        row = dict(five_rows()[0])
        row.update(pc_model=f"M{i:02d}", customer_contact_number=f"555-1{i:02d}", sale_price=D("10.00"))
        data.append(row)
    folder = sheet_dir(spark, data)
    top = rows(sheet_jobs.sheet_top_products(spark, folder))
    assert [r["pc_model"] for r in top] == [f"M{i:02d}" for i in range(10)]


def test_case_variant_is_its_own_shop_unless_folded(spark):
    folder = sheet_dir(spark, variant(five_rows(), 1, continent="africa"))
    assert sheet_jobs.build_dim_location(spark, folder).count() == 3
    folded = rows(sheet_jobs.folded_dim_location(spark, folder))
    assert sorted((r["continent"], r["shop_age"]) for r in folded) == [("africa", 4), ("europe", None)]


def test_refresh_twice_gives_same_tables(spark, base):
    a = {r["check_name"]: r["total_rows"] for r in rows(sheet_jobs.gold_full_refresh_job(spark, base))}
    b = {r["check_name"]: r["total_rows"] for r in rows(sheet_jobs.gold_full_refresh_job(spark, base))}
    assert a == b


def test_sales_find_their_members_when_digests_collide(spark, base, monkeypatch):
    tried, digest = [], facts.digest

    def weak(dim, seed):
        tried.append(seed)
        return F.lit(7).cast("long") if seed == 0 else digest(dim, seed)

    monkeypatch.setattr(facts, "digest", weak)
    store = TableStore(spark, work_root(spark, "collisions"))
    silver = silver_reload(read_sheet(spark, base), store)
    gold_full_refresh(silver, store)
    gold = read_store(store, GOLD_NAMES)
    found = gold.fact.join(gold.customer, "customer_id").join(gold.location, "location_id")
    key = ["customer_contact_number", "shop_name", "sale_price"]
    assert sorted(map(str, found.select(*key).collect())) == sorted(map(str, silver.where("purchase_date IS NOT NULL").select(*key).collect()))
    assert set(tried) == {0, 1}


def test_lookups_move_no_text_keys(spark, base):
    silver = sheet_jobs.sheet_silver(spark, base)
    dims = {d.entity: build_dimension(d, silver) for d in facts.LOOKUP_ORDER}
    plan = facts.find_members(silver, dims)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if " Join LeftOuter" in f" {line.lstrip(' :+-')}"]
    assert len(joins) == 4 and not any(c in j for j in joins for d in facts.LOOKUP_ORDER for c in d.lookup)
    assert sum("shuffle_hash" in j for j in joins) == 3
