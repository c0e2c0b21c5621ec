"""Insert-only merges, fact appends, conflicts and resumable loads over deliveries."""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

import pytest

from extract_fixture import HEADER, delivery, lines_frame, sale
from tessera.operators.dimensions import LoadConflict
from tessera.plans import extract_jobs
from tessera.plans import incremental as inc
from tessera.plans.warehouse import PUBLISHED_NAMES, SCHEMAS, published_paths, read_store
from tessera.sources.store import TableStore

D = decimal.Decimal
T1 = dt.datetime(2024, 4, 2, 9, 0)
T2 = dt.datetime(2024, 4, 3, 9, 0)
T3 = dt.datetime(2024, 4, 4, 9, 0)


def published_warehouse(spark) -> str:
    """A tiny published warehouse (made up): one shop, customer, product, rep, two days, one sale."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {
        "location": [(7, "Africa", "Kenya", "Nairobi", "Shop A", 9)],
        "customer": [(3, "Ann", "Lee", "0700 1", "ann@example.com")],
        "product": [(4, "Make", "M1", "SSD", "512GB", "16GB", D("900.00"))],
        "employee": [(2, "Rep One", "Retail", 10)],
        "calendar": [
            (20240401, dt.date(2024, 4, 1), 1, 4, "April", 2, 2024, "Monday"),
            (20240402, dt.date(2024, 4, 2), 2, 4, "April", 2, 2024, "Tuesday"),
        ],
        "fact": [(11, 7, 3, 4, 2, 20240401, None, D("50.00"), D("100.00"), "Cash", D("0.00"),
                  D("0.00"), "Online", "High", D("0.00"), 700)],
    }
    for role, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[role]).coalesce(1).write.parquet(
            f"{folder}/{PUBLISHED_NAMES[role]}.parquet"
        )
    return folder


def batches():
    b1 = delivery("x.csv", T1, HEADER, [
        sale(),                                             # all members known
        sale(shop="Shop N", age="5", contact="0700 2"),     # new shop and customer
        sale(shop="Shop N", age="6", contact="0700 2", purchase="2024-03-30 00:00:00."),
        sale(age="1"),                                      # known shop, smaller age: ignored
    ], 1)
    b2 = delivery("y.csv", T2, HEADER, [
        sale(shop="Shop N", age="1", contact="0700 3", rep="Rep New", purchase="2024-04-06 00:00:00.",
             ship="2024-04-08 00:00:00."),
        sale(contact="0700 1", email="moved@example.com"),  # known customer, changed email: skipped
    ], 20)
    b3 = delivery("x.csv", T3, HEADER, [                    # x.csv delivered again
        sale(),
        sale(shop="Shop N", age="5", contact="0700 2"),
        sale(shop="Shop N", age="6", contact="0700 2", purchase="2024-03-30 00:00:00."),
        sale(age="1"),
    ], 40)
    return b1, b2, b3


def load(spark, lines, chunk=None, on_published=None, root=None):
    source = published_warehouse(spark)
    store = TableStore(spark, root or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inc.ensure_published(store, published_paths(source))
    inc.load_deliveries(store, lines, chunk=chunk, on_published=on_published)
    return store


def test_merges_and_appends(spark):
    b1, b2, b3 = batches()
    store = load(spark, lines_frame(spark, b1 + b2 + b3))
    wh = read_store(store, PUBLISHED_NAMES)
    loc = {r["shop_name"]: (r["location_id"], r["shop_age"]) for r in wh.location.collect()}
    assert loc["Shop A"] == (7, 9)
    assert loc["Shop N"][0] > 7 and loc["Shop N"][1] == 5
    cust = {r["customer_contact_number"]: r.asDict() for r in wh.customer.collect()}
    assert cust["0700 1"]["customer_email_address"] == "ann@example.com"
    assert cust["0700 3"]["customer_id"] > cust["0700 2"]["customer_id"] > 3
    emp = {r["sales_person_name"]: r["employee_id"] for r in wh.employee.collect()}
    assert emp["Rep New"] > 2
    days = sorted(r["date_id"] for r in wh.calendar.collect())
    assert days == [20240330, 20240331, 20240401, 20240402, 20240403, 20240404, 20240405,
                    20240406, 20240407, 20240408]
    fact = wh.fact.collect()
    assert len(fact) == 1 + 4 + 2 + 4
    new_ids = sorted(r["sale_id"] for r in fact if r["sale_id"] != 11)
    assert new_ids == list(range(12, 22))
    by_id = {r["sale_id"]: r for r in fact}
    # batch 2's sales come after batch 1's, batch 3's after both
    assert {by_id[i]["purchase_date_id"] for i in range(16, 18)} == {20240406, 20240401}
    record = sorted(store.read(inc.LOAD_RECORD, inc.RECORD_SCHEMA).collect(), key=lambda r: r["batch_order"])
    assert [(r["file_name"], r["data_lines"], r["loaded_rows"], r["quarantined_rows"]) for r in record] == [
        ("x.csv", 4, 4, 0), ("y.csv", 2, 2, 0), ("x.csv", 4, 4, 0)]
    counts = {r["check_name"]: (r["total_rows"], r["null_ship_date_id"])
              for r in inc.warehouse_counts(store).collect()}
    assert counts["wh_sales"] == (11, 10)


def test_rerun_applies_nothing_twice(spark):
    b1, b2, b3 = batches()
    lines = lines_frame(spark, b1 + b2 + b3)
    store = load(spark, lines)
    before = store.read(PUBLISHED_NAMES["fact"], SCHEMAS["fact"]).count()
    inc.load_deliveries(store, lines)
    assert store.read(PUBLISHED_NAMES["fact"], SCHEMAS["fact"]).count() == before


def test_conflict_publishes_earlier_batches_only(spark):
    b1, b2, _ = batches()
    clash = delivery("z.csv", T2, HEADER, [
        sale(contact="0700 5", name="Cy"), sale(contact="0700 5", name="Di")], 60)
    lines = lines_frame(spark, b1 + clash)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(LoadConflict):
        load(spark, lines, root=root)
    store = TableStore(spark, root)
    fact = store.read(PUBLISHED_NAMES["fact"], SCHEMAS["fact"]).count()
    assert fact == 1 + 4
    contacts = {r["customer_contact_number"] for r in store.read(PUBLISHED_NAMES["customer"], SCHEMAS["customer"]).collect()}
    assert "0700 5" not in contacts and "0700 2" in contacts
    landed = lambda: sorted((r.source_file, r.source_line) for r in store.read(inc.LANDING, inc.LANDING_SCHEMA).collect())
    assert landed() == [("x.csv", n) for n in range(2, 6)]
    corrected = delivery("z.csv", T2, HEADER, [sale(contact="0700 5", name="Cy"), sale(contact="0700 6", name="Di")], 60)
    inc.load_deliveries(store, lines_frame(spark, b1 + corrected))
    assert landed() == [*(("x.csv", n) for n in range(2, 6)), ("z.csv", 2), ("z.csv", 3)]


def test_new_rows_are_checked(spark):
    day = spark.createDataFrame([(20240401,), (20240401,)], "date_id int")
    with pytest.raises(LoadConflict, match="share keys"):
        inc._check_new_rows({"calendar": day}, {}, PUBLISHED_NAMES)


def test_customer_history(spark):
    source = published_warehouse(spark)
    b1, b2, b3 = batches()
    lines_frame(spark, b1 + b2 + b3).write.parquet(f"{source}/extract_lines.parquet")
    before = next(r.customer_email_address for r in spark.read.parquet(f"{source}/wh_customer.parquet").collect() if r.customer_contact_number == "0700 1")
    got = sorted(tuple(r) for r in extract_jobs.customer_history(spark, source).collect())
    emails = [r[2] for r in got]
    assert {r[0] for r in got} == {"0700 1"} and [r[1] for r in got] == list(range(1, len(got) + 1))
    assert emails[0] == before and "moved@example.com" in emails and all(a != b for a, b in zip(emails, emails[1:]))
    assert got[0][3] is None and [r[4] for r in got] == [*(r[3] for r in got[1:]), None]
    assert all(r[5:] == (emails[0], emails[-1]) for r in got)


def test_stop_and_restart_equals_one_run(spark):
    b1, b2, b3 = batches()
    lines = lines_frame(spark, b1 + b2 + b3)
    whole = load(spark, lines)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    calls = []

    def stop_after_first(pub):
        calls.append(pub.version)
        if len(calls) == 1:
            raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        load(spark, lines, chunk=1, on_published=stop_after_first, root=root)
    resumed = TableStore(spark, root)
    inc.load_deliveries(resumed, lines, chunk=1)

    def record(store):
        return sorted(
            (r["file_name"], r["received_at"], r["data_lines"], r["loaded_rows"], r["quarantined_rows"], r["batch_order"])
            for r in store.read(inc.LOAD_RECORD, inc.RECORD_SCHEMA).collect()
        )

    def content(store, role):
        df = store.read(PUBLISHED_NAMES[role], SCHEMAS[role])
        cols = [c for c in df.columns if not c.endswith("_id") or role == "calendar"]
        return sorted(tuple(r[c] for c in cols) for r in df.collect())

    assert record(resumed) == record(whole)
    for role in ["location", "customer", "product", "employee", "calendar", "fact"]:
        assert content(resumed, role) == content(whole, role)


def test_separate_publications_share_one_computation(spark, monkeypatch):
    b1, b2, b3 = batches()
    parsed, published = [], []
    classify = inc.classify_lines
    monkeypatch.setattr(inc, "classify_lines", lambda lines: parsed.append(1) or classify(lines))
    store = load(spark, lines_frame(spark, b1 + b2 + b3), chunk=1, on_published=published.append)
    assert len(parsed) == 1 and len(published) == 3
    for pub, sales, shops in zip(published, (5, 7, 11), (2, 2, 2)):
        wh = read_store(store, PUBLISHED_NAMES, pub)
        assert (wh.fact.count(), wh.location.count()) == (sales, shops)
        assert pub.meta[inc.NEXT_KEYS]["wh_sales"] == wh.fact.agg({"sale_id": "max"}).first()[0] + 1
        assert len(pub.tables["wh_employee"]) == len(pub.tables["wh_sales"]) == len(store.file_sizes("wh_employee", pub))
        assert pub.meta[inc.NEXT_KEYS]["wh_customer"] == wh.customer.agg({"customer_id": "max"}).first()[0] + 1


def test_ignored_customer_changes_are_listed(spark):
    from extract_fixture import lines_frame as frame
    from tessera.plans import extract_jobs

    source = published_warehouse(spark)
    b1, b2, _ = batches()
    frame(spark, b1 + b2).coalesce(1).write.parquet(f"{source}/extract_lines.parquet")
    got = [r.asDict() for r in extract_jobs.merge_ignored_changes(spark, source).collect()]
    assert got == [{
        "customer_contact_number": "0700 1", "known_name": "Ann", "known_surname": "Lee",
        "known_email": "ann@example.com", "new_name": "Ann", "new_surname": "Lee",
        "new_email": "moved@example.com", "row_count": 1,
    }]
    merged = extract_jobs.merge_dim_customer(spark, source)
    emails = {r["customer_contact_number"]: r["customer_email_address"] for r in merged.collect()}
    assert emails["0700 1"] == "ann@example.com" and set(emails) == {"0700 1", "0700 2", "0700 3"}
