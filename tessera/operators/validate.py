"""Validating landed extract rows against the warehouse's column rules.

A row is valid when no text exceeds its declared width, every required
column is present, and both date texts read as Silver reads them. The first
failing rule names the row's quarantine reason: too_long, missing_value,
bad_date, in that order. Valid rows get typed dates and nothing else
changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import bad_purchase_text, bad_ship_text
from tessera.operators.clean import typed_dates
from tessera.schemas import TEXT_WIDTHS

# Columns a valid extract row must carry.
REQUIRED = [
    "continent", "country_or_state", "province_or_city", "shop_name",
    "pc_make", "pc_model", "storage_type", "storage_capacity", "ram",
    "customer_name", "customer_surname", "customer_contact_number",
    "sales_person_name", "sales_person_department",
    "cost_price", "sale_price", "payment_method", "discount_amount", "finance_amount",
    "channel", "priority", "cost_of_repairs", "purchase_date",
]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def silver_reason() -> Column:
    """The first failing rule of a landed row, NULL when it is valid."""
    too_long = _any([F.coalesce(F.length(c) > w, F.lit(False)) for c, w in TEXT_WIDTHS.items()])
    missing = _any([F.col(c).isNull() for c in REQUIRED])
    bad_date = bad_purchase_text(F.col("purchase_date")) | F.coalesce(
        bad_ship_text(F.col("ship_date")), F.lit(False)
    )
    return (
        F.when(too_long, F.lit("too_long"))
        .when(missing, F.lit("missing_value"))
        .when(bad_date, F.lit("bad_date"))
    )


def valid_rows(passed: DataFrame) -> DataFrame:
    """Rows that passed, dates typed (they are known to read)."""
    return typed_dates(passed, strict=False)
