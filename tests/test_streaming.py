"""The streams land, load and total every delivery exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from extract_fixture import HEADER, arrive, delivery, delivery_folders, lines_frame, sale
from test_incremental import batches, published_warehouse
from tessera.plans import incremental as inc
from tessera.plans.warehouse import PUBLISHED_NAMES, SCHEMAS, published_paths
from tessera.sources.store import TableStore
from tessera.streaming import daily_revenue, stream_ingest, stream_load


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture()
def arrivals(spark):
    b1, b2, b3 = batches()
    bad = delivery("w.csv", dt.datetime(2024, 4, 5, 9), HEADER, [sale()[:30], sale(ship="pending")], 80)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return [b1, b2, b3, bad], delivery_folders(spark, [b1, b2, b3, bad], folder)


def test_bronze_stream_equals_batch_across_restart_and_crash(spark, arrivals, monkeypatch):
    deliveries, files = arrivals
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt, store_root = f"{root}/landing", f"{root}/ckpt", f"{root}/store"
    arrive(spark, files[:2], landing)
    stream_ingest.run_bronze_stream(spark, landing, store_root, ckpt)
    arrive(spark, files[2:], landing)
    real_publish = TableStore.publish
    state = {"n": 0}

    def crash_after_publish(self, *a, **k):
        pub = real_publish(self, *a, **k)
        state["n"] += 1
        if state["n"] == 1:
            raise RuntimeError("lost after publishing")
        return pub

    monkeypatch.setattr(TableStore, "publish", crash_after_publish)
    with pytest.raises(Exception):
        stream_ingest.run_bronze_stream(spark, landing, store_root, ckpt)
    monkeypatch.setattr(TableStore, "publish", real_publish)
    store = stream_ingest.run_bronze_stream(spark, landing, store_root, ckpt)

    lines = lines_frame(spark, [r for d in deliveries for r in d])
    batch = inc.classify_lines(lines)
    keys = ["source_file", "received_at", "source_line", "sale_price", "purchase_date"]
    assert rows_of(stream_ingest.staging_rows(store), keys) == rows_of(inc.landed_rows(batch), keys)
    q_keys = ["source_file", "received_at", "source_line", "reason"]
    expected_q = batch.filter("bronze_reason IS NOT NULL").withColumnRenamed("bronze_reason", "reason")
    assert rows_of(stream_ingest.quarantine_rows(store), q_keys) == rows_of(expected_q, q_keys)


def test_incremental_stream_equals_batch_load(spark, arrivals):
    deliveries, files = arrivals
    source = published_warehouse(spark)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = TableStore(spark, f"{root}/store")
    inc.ensure_published(store, published_paths(source))
    landing = f"{root}/landing"
    arrive(spark, files[:1], landing)
    stream_load.run_incremental_stream(spark, landing, store, f"{root}/ckpt")
    arrive(spark, files[1:], landing)
    stream_load.run_incremental_stream(spark, landing, store, f"{root}/ckpt")

    whole = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    inc.ensure_published(whole, published_paths(source))
    inc.load_deliveries(whole, lines_frame(spark, [r for d in deliveries for r in d]))
    counts = lambda s: rows_of(inc.warehouse_counts(s), ["check_name", "total_rows", "null_ship_date_id"])
    assert counts(store) == counts(whole)
    fact_cols = [c for c in SCHEMAS["fact"].names if not c.endswith("_id")]
    fact = lambda s: rows_of(s.read(PUBLISHED_NAMES["fact"], SCHEMAS["fact"]), fact_cols)
    assert fact(store) == fact(whole)


def brute_force_daily(deliveries_rows):
    """The watermark rule applied row by row in plain Python."""
    import decimal

    arrivals = {}
    for d in deliveries_rows:
        for (_, _, line_no, text, received) in d:
            if line_no == 1:
                continue
            f = text.split(",")
            day = dt.date.fromisoformat(f[22][:10])
            arrivals.setdefault(received, []).append((day, decimal.Decimal(f[19])))
    out = {}
    seen_max = None
    for received in sorted(arrivals):
        mark = None if seen_max is None else seen_max - dt.timedelta(days=7)
        for day, price in arrivals[received]:
            o = out.setdefault(day, [0, decimal.Decimal("0.00"), 0])
            if mark is None or day >= mark:
                o[0] += 1
                o[1] += price
            else:
                o[2] += 1
        top = max(day for day, _ in arrivals[received])
        seen_max = top if seen_max is None else max(seen_max, top)
    return {k: tuple(v) for k, v in out.items()}


def test_daily_revenue_stream_batch_and_brute_force_agree(spark):
    early = delivery("p.csv", dt.datetime(2024, 4, 10, 9), HEADER, [
        sale(purchase="2024-04-09 00:00:00.", price="10.00"),
        sale(purchase="2024-04-01 00:00:00.", price="20.00")], 1)
    later = delivery("q.csv", dt.datetime(2024, 4, 11, 9), HEADER, [
        sale(purchase="2024-04-02 00:00:00.", price="30.00"),   # 2024-04-02 is the watermark: counts
        sale(purchase="2024-04-01 00:00:00.", price="40.00"),   # before it: dropped
        sale(purchase="2024-04-20 00:00:00.", price="50.00")], 10)
    same_time = delivery("r.csv", dt.datetime(2024, 4, 11, 9), HEADER, [
        sale(purchase="2024-04-03 00:00:00.", price="60.00")], 20)   # arrives with q.csv
    last = delivery("s.csv", dt.datetime(2024, 4, 12, 9), HEADER, [
        sale(purchase="2024-04-12 00:00:00.", price="70.00"),   # watermark now 2024-04-13: dropped
        sale(purchase="2024-04-13 00:00:00.", price="80.00")], 30)
    deliveries = [early, later, same_time, last]
    expected = brute_force_daily(deliveries)

    batch = daily_revenue.daily_revenue(lines_frame(spark, [r for d in deliveries for r in d]))
    cols = ["purchase_date", "order_count", "total_revenue", "dropped_rows"]
    got = {r[0]: tuple(r[1:]) for r in rows_of(batch, cols)}
    assert got == expected

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = delivery_folders(spark, deliveries, folder)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrive(spark, files[:2], f"{root}/landing")
    daily_revenue.run_daily_revenue_stream(spark, f"{root}/landing", f"{root}/store", f"{root}/ckpt")
    arrive(spark, files[2:], f"{root}/landing")
    store = daily_revenue.run_daily_revenue_stream(spark, f"{root}/landing", f"{root}/store", f"{root}/ckpt")
    streamed = {r[0]: tuple(r[1:]) for r in rows_of(daily_revenue.stream_result(store), cols)}
    assert streamed == expected
