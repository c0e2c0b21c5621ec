"""Sales along the calendar, stored summaries and customers' history against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from helpers import duck, norm
from tessera.operators.differences import multiset_difference
from tessera.operators.timeline import latest_known
from tessera.plans import extract_jobs, trend_jobs
from tessera.plans.full_refresh import clear_warehouse
from tessera.plans.history import DETAILS, NUMBER
from tessera.plans.warehouse import PUBLISHED_NAMES
from tessera.schemas import FACT_COLUMNS
from tessera.sources.store import TableStore


def test_latest_known_before_or_on_the_day(spark):
    wanted = spark.createDataFrame([(1, 5), (1, 6), (1, 9), (2, 1)], "k int, day int")
    known = spark.createDataFrame([(1, None, "start"), (1, 6, "six"), (1, 9, "nine")], "k int, day int, value string")
    found = lambda same: {(r.k, r.day): r.value for r in latest_known(wanted, known, ["k"], "day", "value", same).collect()}
    assert found(False) == {(1, 5): "start", (1, 6): "start", (1, 9): "six", (2, 1): None}
    assert found(True) == {(1, 5): "start", (1, 6): "six", (1, 9): "nine", (2, 1): None}


def plain_history(spark, source):
    """Versions and totals per customer, row by row."""
    shown, start, number_of, sales = defaultdict(dict), {}, {}, defaultdict(list)
    for c in duck(source, "SELECT customer_contact_number, customer_name, customer_surname, customer_email_address, customer_id FROM wh_customer ORDER BY customer_id NULLS FIRST")[1]:
        start.setdefault(c[0], c[1:4])
        number_of[c[4]] = c[0]
    for r in sorted(extract_jobs.extract_silver(spark, source).collect(), key=lambda r: (r.received_at, r.source_file, r.source_line)):
        shown[r[NUMBER]][r.purchase_date] = tuple(r[c] for c in DETAILS)
        sales[r[NUMBER]].append((int(r.purchase_date.strftime("%Y%m%d")), r.sale_price))
    for customer, day, price in duck(source, "SELECT customer_id, purchase_date_id, sale_price FROM wh_sales")[1]:
        if customer in number_of:
            sales[number_of[customer]].append((day, price))
    out = Counter()
    for number in {*start, *shown}:
        versions = [(None, start[number])] if number in start else []
        for day, details in sorted(shown[number].items()):
            if not versions or versions[-1][1] != details:
                versions.append((day, details))
        for i, (begin, details) in enumerate(versions):
            end = versions[i + 1][0] if i + 1 < len(versions) else None
            low, high = (int(d.strftime("%Y%m%d")) if d else other for d, other in ((begin, 0), (end, 10**9)))
            own = [p for d, p in sales[number] if low <= d < high]
            out[number, i + 1, *details, begin, end, len(own), norm(sum(own, start=norm_zero()))] += 1
    return out


def norm_zero():
    from decimal import Decimal

    return Decimal("0.00")


def test_history_names_the_details_of_the_day(spark, sf01):
    got = Counter(tuple(norm(v) for v in r) for r in trend_jobs.history_warehouse(spark, sf01).collect())
    want = plain_history(spark, sf01)
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
    assert max(row[1] for row in got) > 1


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_quarters_share_about_as_many_customers(spark, request, where):
    source = request.getfixturevalue(where)
    people = defaultdict(set)
    for day, customer in duck(source, "SELECT purchase_date_id, customer_id FROM wh_sales WHERE purchase_date_id IS NOT NULL AND customer_id IS NOT NULL")[1]:
        people[day // 10000 * 10 + (day // 100 % 100 + 2) // 3].add(customer)
    rows = trend_jobs.shared_customers_by_quarter(spark, source).collect()
    assert {(r.first_quarter, r.second_quarter) for r in rows} == {(a, b) for a in people for b in people if a < b}
    for r in rows:
        a, b = people[r.first_quarter], people[r.second_quarter]
        assert abs(r.shared_customers - len(a & b)) <= max(10, 0.1 * len(a & b))
        for estimate, exact in ((r.first_customers, a), (r.second_customers, b), (r.all_customers, a | b)):
            assert abs(estimate - len(exact)) <= 0.03 * len(exact)


def test_percentiles_are_within_a_point_of_rank(spark, sf01):
    prices = defaultdict(list)
    for day, price in duck(sf01, "SELECT try_strptime(purchase_date_id::VARCHAR, '%Y%m%d')::DATE, sale_price FROM wh_sales")[1]:
        for kind, start in (("month", day.replace(day=1)), ("quarter", dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)), ("year", dt.date(day.year, 1, 1))):
            prices[kind, start].append(price)
    rows = trend_jobs.price_percentiles(spark, sf01).collect()
    assert {(r.period_type, r.period_start): r.order_count for r in rows} == {k: len(v) for k, v in prices.items()}
    for r in rows:
        own = prices[r.period_type, r.period_start]
        for rank, price in ((50, r.median_price), (95, r.p95_price)):
            assert sum(p < price for p in own) <= (rank + 1) / 100 * len(own)
            assert sum(p <= price for p in own) >= (rank - 1) / 100 * len(own)


def test_difference_counts_repeats(spark):
    schema = "a int, b string, other int"
    before = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (2, None, 3), (3, "y", 4)], schema)
    after = spark.createDataFrame([(1, "x", 9), (2, None, 9), (2, None, 9), (3, "y", 9), (None, None, 9)], schema)
    found = lambda a, b: {tuple(r) for r in multiset_difference(a, b, ["a", "b"]).collect()}
    assert found(before, after) == {(1, "x", 2, 1), (2, None, 1, 2), (None, None, 0, 1)}
    assert found(after, before) == {(1, "x", 1, 2), (2, None, 2, 1), (None, None, 1, 0)}
    assert found(before, before) == set()


def test_clearing_an_empty_warehouse(spark, scratch):
    rows = clear_warehouse(TableStore(spark, scratch), PUBLISHED_NAMES).collect()
    assert {(r.removed_rows, r.total_rows) for r in rows} == {(0, 0)} and len(rows) == 6
