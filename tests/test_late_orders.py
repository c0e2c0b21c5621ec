"""Overdue sales and redelivered lines, followed over restarts, match plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from extract_fixture import HEADER, arrive, delivery, delivery_folders, sale
from tessera.sources.store import TableStore
from tessera.streaming import overdue_orders, redelivered_lines

SHIPPED = "2024-05-01 00:00:00."


def day(month, number, hour=9):
    return dt.datetime(2024, month, number, hour)


def sales_over_time():
    """Made-up deliveries: (contact, purchase day, shipped) of each sale, by name and arrival."""
    plan = [
        ("a", day(4, 2), [("1", "2024-04-01", False), ("2", "2024-04-01", False), ("3", "2024-04-02", False), ("4", "2024-02-01", False)]),
        ("b", day(5, 1), [("2", "2024-04-01", True), ("5", "2024-03-31", True), ("5", "2024-03-31", False)]),
        ("c", day(5, 2), [("3", "2024-04-02", False), ("1", "2024-04-01", False)]),
        ("d", day(5, 2), [("6", "2024-04-01", False), ("6", "2024-04-01", True)]),
        ("e", day(5, 3), [("3", "2024-04-02", True), ("1", "2024-04-01", True), ("4", "2024-02-01", False), ("7", "2024-01-01", False)]),
        ("f", day(6, 9), [("4", "2024-02-01", False), ("8", "2024-06-01", False), ("7", "2024-01-01", True)]),
    ]
    return plan, [
        delivery(f"{name}.csv", at, HEADER, [sale(contact=c, purchase=f"{p} 00:00:00.", ship=SHIPPED if s else "N/A") for c, p, s in rows], 100 * i)
        for i, (name, at, rows) in enumerate(plan)
    ]


def expected_reports(plan):
    seen, judged, out = {}, set(), {}
    for at in sorted({at for _, at, _ in plan}):
        for contact, bought, shipped in (r for _, when, rows in plan if when == at for r in rows):
            seen[contact, bought] = seen.get((contact, bought), False) or shipped
        for key, shipped in seen.items():
            if key not in judged and (at.date() - dt.date.fromisoformat(key[1])).days > 30:
                judged.add(key)
                if not shipped:
                    out[key] = at
    return out


@pytest.mark.parametrize("cuts", [[0, 6], [0, 1, 2, 4, 5, 6], [0, 4, 6]])
def test_overdue_sales_are_reported_once(spark, scratch, cuts):
    plan, rows = sales_over_time()
    folders = delivery_folders(spark, rows, f"{scratch}/deliveries")
    for a, b in zip(cuts, cuts[1:]):
        arrive(spark, folders[a:b], f"{scratch}/landing")
        found = overdue_orders.run_overdue_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
    got = Counter((r.customer_contact_number, str(r.purchase_date), r.reported_at) for r in found.collect())
    assert got == Counter((*key, at) for key, at in expected_reports(plan).items())


def expected_matches(rows):
    deliveries = {(r[1], r[4]) for d in rows for r in d}
    lines = [r for d in rows for r in d]
    out = []
    for line_id, name, no, text, at in lines:
        earlier = [t for n, t in deliveries if n == name and t < at and at - t <= dt.timedelta(days=7)]
        if earlier:
            first = min(((r[0], r[3]) for r in lines if (r[1], r[2], r[4]) == (name, no, min(earlier))), default=None)
            out.append((line_id, min(earlier), first and first[0], bool(first) and first[1] == text))
    return sorted(out)


@pytest.mark.parametrize("cuts", [[0, 6], [0, 1, 2, 3, 4, 5, 6]])
def test_redelivered_lines_meet_their_first_delivery(spark, scratch, monkeypatch, cuts):
    rows = [
        delivery("a.csv", day(4, 1), HEADER, ["x,1", "y", None], 1),
        delivery("b.csv", day(4, 2), HEADER, ["x,1"], 20),
        delivery("a.csv", day(4, 3), HEADER, ["x,1", "y ", None, "new"], 40),
        delivery("a.csv", day(4, 8), HEADER, ["x,1"], 60),  # seven days to the hour
        delivery("a.csv", day(4, 8, 10), HEADER.lower(), ["x,1", "y "], 80),  # an hour more: the second delivery is its original
        delivery("b.csv", day(5, 9), HEADER, ["x,1"], 99),
    ]
    rows[0].append((9, "a.csv", 2, "repeated number", day(4, 1)))
    folders = delivery_folders(spark, rows, f"{scratch}/deliveries")
    publish, lost = TableStore.publish, []

    def lose_once(self, *args, **kwargs):
        done = publish(self, *args, **kwargs)
        if not lost:
            lost.append(done)
            raise RuntimeError("stopped after publishing")
        return done

    monkeypatch.setattr(TableStore, "publish", lose_once)
    follow = lambda: redelivered_lines.run_redelivery_stream(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint")
    for a, b in zip(cuts, cuts[1:]):
        arrive(spark, folders[a:b], f"{scratch}/landing")
        if not lost:
            with pytest.raises(Exception, match="stopped after publishing"):
                follow()
        found = follow()
    got = sorted((r.line_id, r.first_received, r.first_line_id, r.unchanged) for r in found.collect())
    assert got == expected_matches(rows)
