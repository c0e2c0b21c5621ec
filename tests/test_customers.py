"""Customers held under several numbers, and removed personal details, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from helpers import duck
from tessera.operators.links import linked_groups
from tessera.plans import customer_jobs as jobs
from tessera.plans import extract_jobs
from tessera.plans.warehouse import read_published
from tessera.sources.tables import read_sheet


def plain_groups(pairs):
    """Number -> (smallest number, size) by following links one at a time."""
    holders, emails = defaultdict(set), defaultdict(set)
    for number, email in pairs:
        if number is not None and email is not None and "@" in email:
            email = "".join(c.lower() if "A" <= c <= "Z" else c for c in email.strip(" "))
            holders[email].add(number)
            emails[number].add(email)
    out = {}
    for start in sorted(emails):
        if start in out:
            continue
        group, todo = {start}, [start]
        while todo:
            for other in {n for e in emails[todo.pop()] for n in holders[e]} - group:
                group.add(other)
                todo.append(other)
        if len(group) > 1:
            out |= dict.fromkeys(group, (start, len(group)))
    return out


def found(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r.customer_contact_number: (r.group_number, r.group_size) for r in rows}


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_linked_customers(spark, request, where):
    source = request.getfixturevalue(where)
    held = "SELECT customer_contact_number, customer_email_address FROM "
    pairs = [p for t in ("sheet", "wh_customer") for p in duck(source, held + t)[1]]
    pairs += [(r.customer_contact_number, r.customer_email_address) for r in extract_jobs.extract_silver(spark, source).collect()]
    assert found(jobs.linked_customers(spark, source)) == plain_groups(pairs)


def test_chains_stars_and_odd_addresses(spark):
    # Made-up contact numbers and addresses.
    rng = random.Random(3)
    order = rng.sample(range(300), 300)
    pairs = [(f"c{a}", f"chain{i + d}@x") for i, a in enumerate(order) for d in (0, 1)]
    pairs += [(f"s{i}", "Hub@X " if i % 2 else " hub@x") for i in range(500)]
    pairs += [(f"r{rng.randrange(400)}", f"{rng.randrange(400)}@y") for _ in range(380)]
    pairs += [(None, "hub@x"), ("n1", None), ("n2", None), ("n3", "none"), ("n4", "none"), ("", "é@x"), ("é", "É@x"), ("￿", "z@x"), ("\U0001f600", "Z@X")]
    df = spark.createDataFrame(pairs * 2, "customer_contact_number string, customer_email_address string")
    got = found(jobs.linked_numbers(df))
    assert got == plain_groups(pairs)
    assert got["\U0001f600"] == ("￿", 2) and "é" not in got and got["c7"][1] == 300
    assert jobs.linked_numbers(df.limit(0)).count() == 0


def test_groups_of_numbers(spark):
    links = spark.createDataFrame([(9, 5), (5, 2), (8, 2), (7, 6)], "a int, b int")
    assert {tuple(r) for r in linked_groups(links).collect()} == {(2, 2), (5, 2), (8, 2), (9, 2), (6, 6), (7, 6)}


def test_only_expired_details_change(spark, sf01):
    wh, cut = read_published(spark, sf01), dt.date(2022, 7, 1)
    sources = read_sheet(spark, sf01), wh.customer
    *copies, _ = jobs.pseudonymise(*sources, wh.fact, cut)
    expired = {r[0] for r in jobs.expired_numbers(*sources, wh.fact, cut).collect()}
    personal = [jobs.NUMBER, "customer_name", "customer_surname", jobs.EMAIL]
    names = []
    for source, copy in zip(sources, copies, strict=True):
        assert copy.schema.names == source.schema.names
        rest = [c for c in source.columns if c not in personal]
        before, after = source.collect(), copy.collect()
        kept = [r for r in before if r[jobs.NUMBER] not in expired]
        cleared = [r for r in after if (r.customer_name, r.customer_surname, r[jobs.EMAIL]) == ("Removed", "Removed", None)]
        assert cleared and len(cleared) + len(kept) == len(before) == len(after)
        assert Counter(after) - Counter(cleared) == Counter(kept)
        values = lambda rows: Counter(tuple(r[c] for c in rest) for r in rows)
        assert values(after) == values(before)
        # each number has one pseudonym: as many rows under it as the number had
        sizes = lambda rows: Counter(Counter(r[jobs.NUMBER] for r in rows).values())
        assert sizes(cleared) == sizes([r for r in before if r[jobs.NUMBER] in expired])
        names.append({r[jobs.NUMBER] for r in cleared})
    assert len(names[0] | names[1]) == len(expired) and all(len(n) <= 50 for n in names[0] | names[1])
    assert names[0] & names[1] and not (names[0] | names[1]) & expired


def test_the_secret_is_in_no_plan_and_new_each_time(spark):
    # Made-up customers.
    rows = spark.createDataFrame([("0700 1", "Ann", "Lee", "a@x"), (None, "Bo", "Ng", None)], "customer_contact_number string, customer_name string, customer_surname string, customer_email_address string")
    expired = spark.createDataFrame([("0700 1",)], "customer_contact_number string")
    made = []
    for secret in ("first-secret", "second-secret"):
        df = jobs.pseudonymised(rows, expired, spark.createDataFrame([(secret,)], "key string"))
        made.append({r.customer_name: r.customer_contact_number for r in df.collect()})
        assert secret not in df._jdf.queryExecution().toString()
    assert made[0]["Bo"] is None and made[0]["Removed"] != made[1]["Removed"]


def test_rows_of_recent_sales_are_not_looked_up(spark, sf001, monkeypatch):
    plans = {}
    stored = jobs.stored

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(jobs, "stored", noted)
    wh = read_published(spark, sf001)
    jobs.pseudonymise(read_sheet(spark, sf001), wh.customer, wh.fact, dt.date(2022, 7, 1))
    first, *_ = plans["cleared-sheet"].partition("Join")
    assert "Union" in first and "Filter" in first
