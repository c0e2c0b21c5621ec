"""Landing delivered CSV lines: quoting, header binding, rejects and their reasons."""

from __future__ import annotations

import datetime as dt
import decimal

from extract_fixture import HEADER, OLD_HEADER, delivery, lines_dir, lines_frame, old_sale, sale
from tessera.plans import extract_jobs
from tessera.plans import incremental as inc
from tessera.sources import extract

D = decimal.Decimal
T0 = dt.datetime(2024, 4, 2, 9, 0)


def classify(spark, rows):
    return {r["source_line"]: r.asDict() for r in inc.classify_lines(lines_frame(spark, rows)).collect()}


def test_quoting_header_binding_and_defaults(spark):
    quoted = sale(shop='"Matrix, Systems & Co"', name='"Ann ""Jo"""')
    rows = delivery("a.csv", T0, HEADER, [quoted, sale() + "\r"], 1)
    rows += delivery("old.csv", T0, OLD_HEADER, [old_sale()], 10)
    got = inc.classify_lines(lines_frame(spark, rows)).collect()
    by = {(r["source_file"], r["source_line"]): r for r in got}
    a2 = by[("a.csv", 2)]
    assert a2["shop_name"] == "Matrix, Systems & Co" and a2["customer_name"] == 'Ann "Jo"'
    assert a2["bronze_reason"] is None and a2["silver_reason"] is None
    a3 = by[("a.csv", 3)]
    assert a3["cost_of_repairs"] == D("0.00") and a3["bronze_reason"] is None
    old = by[("old.csv", 2)]
    assert old["discount_amount"] == D("0.00") and old["finance_amount"] == D("0.00")
    assert old["cost_of_repairs"] == D("0.00")
    assert old["customer_email_address"] is None  # empty field is NULL
    assert old["pc_market_price"] == D("500.00")


def test_reject_reasons_in_order(spark):
    lines = [
        sale()[:40],                                   # truncated: too few fields
        sale() + ",extra",                             # one field too many
        sale(shop='"Unclosed, shop'),                  # unclosed quote spoils the line
        sale(price='"1 299,00"'),                      # text in a number field
        sale(age="unknown"),
        sale(price="12.345"),                          # three decimals
        sale(ram="R" * 30),                            # longer than its width
        sale(shop=""),                                 # missing shop name
        sale(discount=""),                             # missing discount
        sale(purchase=""),                             # missing purchase date
        sale(purchase="2024-02-30 00:00:00."),         # impossible day
        sale(purchase="31/05/2024"),                   # foreign format
        sale(ship="pending"),
        sale(ship=" N/A "),                            # unshipped, valid
        sale(ram="R" * 30, shop=""),                   # too_long wins over missing_value
    ]
    got = classify(spark, delivery("b.csv", T0, HEADER, lines, 100))
    reason = {n: got[n]["bronze_reason"] or got[n]["silver_reason"] for n in got}
    assert [reason[n] for n in range(2, 17)] == [
        "field_count", "field_count", "field_count", "bad_number", "bad_number", "bad_number",
        "too_long", "missing_value", "missing_value", "missing_value", "bad_date", "bad_date",
        "bad_date", None, "too_long",
    ]


def test_delivery_without_header_rejects_its_lines(spark):
    rows = [(1, "c.csv", 2, sale(), T0)]
    got = classify(spark, rows)
    assert got[2]["bronze_reason"] == "field_count"


def test_quarantine_summary_and_bad_casts(spark):
    lines = [sale(), sale(purchase="31/05/2024"), sale(purchase="31/05/2024"), sale(ship="pending"),
             sale()[:20]]
    folder = lines_dir(spark, delivery("d.csv", T0, HEADER, lines, 1))
    summary = {r["reason"]: r["lines"] for r in extract_jobs.extract_quarantine_summary(spark, folder).collect()}
    assert summary == {"bad_date": 3, "field_count": 1}
    casts = {(r["column_name"], r["value"]): r["row_count"] for r in extract_jobs.find_bad_casts(spark, folder).collect()}
    assert casts == {("purchase_date", "31/05/2024"): 2, ("ship_date", "pending"): 1}
    landed = extract_jobs.bronze_ingest(spark, folder)
    assert landed.count() == 4
    silver = extract_jobs.extract_silver(spark, folder)
    assert silver.count() == 1 and dict(silver.dtypes)["purchase_date"] == "date"


def test_lines_of_many_deliveries_find_their_headers(spark, monkeypatch):
    rows = delivery("a.csv", T0, HEADER, [sale(price=f"{n}.00") for n in range(1, 70)], 1)
    rows += delivery("b.csv", T0, OLD_HEADER, [old_sale(), sale()], 100)
    lines = lines_frame(spark, rows)
    landed = lambda: sorted(map(str, extract.parse_deliveries(lines).collect()))
    few = landed()
    monkeypatch.setattr(extract, "BROADCAST_HEADERS", 0)
    assert landed() == few and len(few) == 71


def test_redelivered_files(spark):
    t1 = T0 + dt.timedelta(hours=5)
    rows = delivery("e.csv", T0, HEADER, [sale()], 1) + delivery("e.csv", t1, HEADER, [sale()], 10)
    rows += delivery("f.csv", T0, HEADER, [sale()], 20) + delivery("f.csv", t1, HEADER, [sale(price="1.00")], 30)
    rows += delivery("g.csv", T0, HEADER, [sale()], 40)
    folder = lines_dir(spark, rows)
    got = {r["file_name"]: (r["deliveries"], r["identical"]) for r in extract_jobs.redelivered_files(spark, folder).collect()}
    assert got == {"e.csv": (2, True), "f.csv": (2, False)}


def test_late_arrival_profile(spark):
    received = dt.datetime(2024, 4, 20, 9, 0)
    lines = [sale(purchase="2024-04-19 00:00:00."), sale(purchase="2024-04-10 00:00:00."),
             sale(purchase="2024-03-01 00:00:00."), sale(purchase="31/05/2024")]
    folder = lines_dir(spark, delivery("h.csv", received, HEADER, lines, 1))
    row = extract_jobs.late_arrival_profile(spark, folder).collect()[0]
    assert (row["valid_rows"], row["later_than_7_days"], row["later_than_30_days"], row["max_lag_days"]) == (3, 2, 1, 50)


def brute_force_landing(rows):
    """Land lines with Python's csv module and plain decimal rules (the slow twin)."""
    import csv
    import re

    from tessera.schemas import DECIMAL_COLUMNS, INT_COLUMNS, SHEET_COLUMNS

    norm = {c.replace("_", ""): c for c in SHEET_COLUMNS}

    def split(text):
        try:
            out = next(csv.reader([text], strict=True))
        except (csv.Error, StopIteration):
            return None
        return out

    heads = {}
    for line_id, name, no, text, rec in rows:
        if no == 1:
            fields = split(text[:-1] if text.endswith("\r") else text)
            heads[(name, rec)] = None if fields is None else [norm.get(f.replace(" ", "").replace("_", "").lower()) for f in fields]
    landed = {}
    for line_id, name, no, text, rec in rows:
        if no == 1:
            continue
        text = text[:-1] if text.endswith("\r") else text
        head = heads.get((name, rec))
        fields = split(text)
        if head is None or fields is None or len(fields) != len(head) or ('"' in text and not _strict_quotes(text)):
            continue
        values = {c: (v if v != "" else None) for c, v in zip(head, fields) if c}
        ok = True
        for c in INT_COLUMNS:
            v = values.get(c)
            if v is not None and not (re.fullmatch(r"-?[0-9]+", v) and -2**31 <= int(v) < 2**31):
                ok = False
        for c in DECIMAL_COLUMNS:
            v = values.get(c)
            if v is not None and not (re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", v) and abs(decimal.Decimal(v)) < 10**8):
                ok = False
        if ok:
            landed[(name, rec, no)] = values
    return landed


def _strict_quotes(text):
    """Quotes only as whole-field delimiters (what the landing accepts)."""
    import re

    field = r'"(?:[^"]|"")*"|(?:[^,"][^,]*)?'
    return re.fullmatch(rf"(?:{field})(?:,(?:{field}))*", text) is not None


def test_landing_matches_python_csv_on_the_extract_tables(spark, sf01, odd):
    from tessera.sources.tables import read_extract_lines

    for folder in (sf01, odd):
        lines = read_extract_lines(spark, folder)
        rows = [tuple(r) for r in lines.collect()]
        want = brute_force_landing(rows)
        got = {
            (r["source_file"], r["received_at"], r["source_line"]): r.asDict()
            for r in inc.landed_rows(inc.classify_lines(lines)).collect()
        }
        assert set(got) == set(want)
        for key, values in want.items():
            for col in ("shop_name", "customer_email_address", "purchase_date", "ship_date"):
                assert got[key][col] == values.get(col), (key, col)
            if values.get("sale_price") is not None:
                assert got[key]["sale_price"] == D(values["sale_price"])


def test_unusual_line_ends_inside_quotes_are_kept(spark):
    lines = [
        sale(shop='"Shop\u0085One"', email='"a b@example.com"'),
        sale(price="0.00\r") + "\r",
        sale(price='"10.00\r"'),
    ]
    got = classify(spark, delivery("c.csv", T0, HEADER, lines, 1))
    assert got[2]["shop_name"] == "Shop\u0085One" and got[2]["customer_email_address"] == "a b@example.com"
    assert got[2]["bronze_reason"] is None and got[2]["silver_reason"] is None
    assert [got[n]["bronze_reason"] for n in (3, 4)] == ["bad_number"] * 2
