"""The star schema as a whole: table names, rules, and loading it.

The same six-table layout exists under two sets of names: the Gold tables a
full refresh builds from the sheet (dim_location ... fact_sales) and the
published warehouse the incremental loads extend (wh_location ... wh_sales).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.operators.dimensions import CUSTOMER, EMPLOYEE, LOCATION, PRODUCT
from tessera.schemas import CALENDAR_FIELDS, FACT_FIELDS, SHEET_FIELDS, struct
from tessera.sources.store import Publication, TableStore

ROLES = ["location", "customer", "product", "employee", "calendar", "fact"]

GOLD_NAMES = {
    "location": "dim_location",
    "customer": "dim_customer",
    "product": "dim_product",
    "employee": "dim_employee",
    "calendar": "dim_date",
    "fact": "fact_sales",
}
PUBLISHED_NAMES = {
    "location": "wh_location",
    "customer": "wh_customer",
    "product": "wh_product",
    "employee": "wh_employee",
    "calendar": "wh_calendar",
    "fact": "wh_sales",
}
# Count labels of the Gold tables.
GOLD_LABELS = {
    "location": "DimLocation",
    "customer": "DimCustomer",
    "product": "DimProduct",
    "employee": "DimEmployee",
    "calendar": "DimDate",
    "fact": "FactSales",
}

_SHEET_TYPES = dict(SHEET_FIELDS)
ENTITY = {"location": LOCATION, "customer": CUSTOMER, "product": PRODUCT, "employee": EMPLOYEE}

SCHEMAS: dict[str, T.StructType] = {
    role: dim.schema(_SHEET_TYPES) for role, dim in ENTITY.items()
}
SCHEMAS["calendar"] = struct(CALENDAR_FIELDS)
SCHEMAS["fact"] = struct(FACT_FIELDS)

# Columns that may hold NULL; every other column is required.
NULLABLE = {
    "location": {"shop_age"},
    "customer": {"customer_email_address"},
    "product": {"pc_market_price"},
    "employee": {"total_sales_per_employee"},
    "calendar": set(),
    "fact": {"ship_date_id", "credit_score"},
}

# Keys that must be unique: the surrogate key, then the natural key.
UNIQUE_KEYS = {
    "location": [["location_id"], list(LOCATION.natural_key)],
    "customer": [["customer_id"], ["customer_contact_number"]],
    "product": [["product_id"], list(PRODUCT.natural_key)],
    "employee": [["employee_id"], list(EMPLOYEE.natural_key)],
    "calendar": [["date_id"]],
    "fact": [["sale_id"]],
}

# Foreign-key roles of the fact: (role, fact column, dimension role, key).
FK_ROLES = [
    ("location", "location_id", "location", "location_id"),
    ("customer", "customer_id", "customer", "customer_id"),
    ("product", "product_id", "product", "product_id"),
    ("employee", "employee_id", "employee", "employee_id"),
    ("purchase_date", "purchase_date_id", "calendar", "date_id"),
    ("ship_date", "ship_date_id", "calendar", "date_id"),
]


def required(role: str) -> list[str]:
    return [f.name for f in SCHEMAS[role].fields if f.name not in NULLABLE[role]]


@dataclass
class Warehouse:
    location: DataFrame
    customer: DataFrame
    product: DataFrame
    employee: DataFrame
    calendar: DataFrame
    fact: DataFrame

    def table(self, role: str) -> DataFrame:
        return getattr(self, role)

    def dims(self) -> dict[str, DataFrame]:
        return {r: self.table(r) for r in ENTITY}

    def fk_roles(self) -> list[tuple[str, str, DataFrame, str]]:
        return [(name, fk, self.table(dim), pk) for name, fk, dim, pk in FK_ROLES]


def read_published(spark: SparkSession, source_dir: str) -> Warehouse:
    """The published warehouse exported as wh_*.parquet files in a folder."""
    parts = {
        role: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
        for role, name in PUBLISHED_NAMES.items()
    }
    return Warehouse(**parts)


def read_store(store: TableStore, names: dict[str, str], publication: Publication | None = None) -> Warehouse:
    pub = publication or store.current()
    return Warehouse(**{role: store.read(names[role], SCHEMAS[role], pub) for role in ROLES})


def published_paths(source_dir: str) -> dict[str, list[str]]:
    """The wh_* files as segments, so a store can publish them by reference."""
    return {name: [f"{source_dir.rstrip('/')}/{name}.parquet"] for name in PUBLISHED_NAMES.values()}
