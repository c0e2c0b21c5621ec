"""A five-row sales sheet that pins down the warehouse rules, and its variants.

All values are made up for the tests. Columns not listed per row hold one
valid constant in every row.
"""

from __future__ import annotations

import copy
import decimal
import tempfile

from tessera.schemas import SHEET_COLUMNS, SHEET_SCHEMA

D = decimal.Decimal

BASE = {
    "continent": "Africa",
    "country_or_state": "Kenya",
    "province_or_city": "Nairobi",
    "shop_name": "Shop A",
    "shop_age": None,
    "pc_make": "Make",
    "pc_model": "Model",
    "storage_type": "SSD",
    "storage_capacity": "512GB",
    "ram": "16GB",
    "pc_market_price": None,
    "customer_name": "Ann",
    "customer_surname": "Lee",
    "customer_contact_number": None,
    "customer_email_address": "ann@example.com",
    "sales_person_name": "Rep",
    "sales_person_department": "Retail",
    "total_sales_per_employee": None,
    "cost_price": D("10.00"),
    "sale_price": None,
    "payment_method": "Cash",
    "discount_amount": D("0.00"),
    "purchase_date": None,
    "ship_date": None,
    "finance_amount": D("0.00"),
    "credit_score": 700,
    "channel": "Online",
    "priority": "High",
    "cost_of_repairs": D("0.00"),
}

# continent, shop_age, storage_type, pc_market_price, contact, sales total, sale price, dates
ROWS = [
    ("Africa", 9, "SSD", D("900.00"), "555-01", 50, D("100.00"), "2024-02-27 00:00:00.", "2024-02-28 00:00:00."),
    ("Africa", 4, "SSD", D("850.00"), "555-02", 20, D("200.00"), "2024-02-28 00:00:00.", "2024-03-01 00:00:00."),
    ("Africa", None, "HDD", D("700.00"), "555-01", 70, D("200.00"), "2024-02-29 00:00:00.", "N/A"),
    ("Europe", None, "HDD", D("750.00"), "555-03", 30, D("400.00"), "2024-03-01 00:00:00.", " N/A "),
    ("Europe", None, "SSD", D("900.00"), "555-04", None, D("50.50"), "2024-03-02 00:00:00.", ""),
]


def five_rows() -> list[dict]:
    out = []
    for cont, age, stype, price, contact, total, sale, p, s in ROWS:
        row = dict(BASE)
        row.update(
            continent=cont, shop_age=age, storage_type=stype, pc_market_price=price,
            customer_contact_number=contact, total_sales_per_employee=total, sale_price=sale,
            purchase_date=p, ship_date=s,
        )
        out.append(row)
    # Row 3 reuses row 1's contact number, so it must carry row 1's identity.
    return out


def sheet_dir(spark, rows: list[dict]) -> str:
    """Write `rows` as <tmp>/sheet.parquet and return the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    data = [tuple(r.get(c) for c in SHEET_COLUMNS) for r in rows]
    spark.createDataFrame(data, SHEET_SCHEMA).coalesce(1).write.parquet(f"{folder}/sheet.parquet")
    return folder


def variant(rows: list[dict], index: int, **changes) -> list[dict]:
    out = copy.deepcopy(rows)
    out[index].update(changes)
    return out
