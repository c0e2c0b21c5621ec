"""Entity dimensions described as data, and their full builds.

Each entity dimension is a natural key, attributes and a reducer. Location,
product and employee keep one row per natural key with the smallest
non-null reading of their one attribute (the readings vary from sale to
sale). Customers are the distinct identity rows and must be unique on the
contact number. The same descriptions drive the full build, the insert-only
merge, the fact's key lookup and the constraint checks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.keys import assign_dense_keys
from tessera.session import written


class LoadConflict(RuntimeError):
    """Input rows break a dimension's declared key; the load stops."""


@dataclass(frozen=True)
class Dimension:
    entity: str  # location, customer, product, employee
    table: str  # dim_location ...
    label: str  # DimLocation ... (count labels)
    key: str  # surrogate key column
    natural_key: tuple[str, ...]  # unique key of a member
    attributes: tuple[str, ...]  # carried columns (customer: the whole identity, in order)
    reduce_min: bool  # True: attributes are min-reduced readings; False: part of identity
    lookup: tuple[str, ...]  # sale columns that find the member

    @property
    def columns(self) -> list[str]:
        if self.reduce_min:
            return [self.key, *self.natural_key, *self.attributes]
        return [self.key, *self.attributes]

    @property
    def identity(self) -> list[str]:
        """Columns whose distinct combinations make the members."""
        if self.reduce_min:
            return list(self.natural_key)
        return [c for c in self.columns if c != self.key]

    def schema(self, sheet_types: dict[str, T.DataType]) -> T.StructType:
        fields = [T.StructField(self.key, T.LongType(), True)]
        fields += [T.StructField(c, sheet_types[c], True) for c in self.columns[1:]]
        return T.StructType(fields)


LOCATION = Dimension(
    "location", "dim_location", "DimLocation", "location_id",
    ("continent", "country_or_state", "province_or_city", "shop_name"),
    ("shop_age",), True,
    ("continent", "country_or_state", "province_or_city", "shop_name"),
)
CUSTOMER = Dimension(
    "customer", "dim_customer", "DimCustomer", "customer_id",
    ("customer_contact_number",),
    ("customer_name", "customer_surname", "customer_contact_number", "customer_email_address"),
    False,
    ("customer_contact_number",),
)
PRODUCT = Dimension(
    "product", "dim_product", "DimProduct", "product_id",
    ("pc_make", "pc_model", "storage_type", "storage_capacity", "ram"),
    ("pc_market_price",), True,
    ("pc_make", "pc_model", "storage_type", "storage_capacity", "ram"),
)
EMPLOYEE = Dimension(
    "employee", "dim_employee", "DimEmployee", "employee_id",
    ("sales_person_name", "sales_person_department"),
    ("total_sales_per_employee",), True,
    ("sales_person_name", "sales_person_department"),
)
ENTITY_DIMENSIONS = [LOCATION, CUSTOMER, PRODUCT, EMPLOYEE]

# Customer identity parts that must be present; the email may be missing.
CUSTOMER_REQUIRED = ("customer_name", "customer_surname", "customer_contact_number")


def required_columns(dim: Dimension) -> list[str]:
    if dim is CUSTOMER:
        return list(CUSTOMER_REQUIRED)
    return list(dim.natural_key)


def members(dim: Dimension, rows: DataFrame, extra_group: list[str] | None = None) -> DataFrame:
    """One row per member (per `extra_group` too, e.g. per batch), no key yet."""
    group = list(extra_group or [])
    if dim.reduce_min:
        return rows.groupBy(*dim.natural_key, *group).agg(
            *[F.min(a).alias(a) for a in dim.attributes]
        )
    return rows.select(*dim.identity, *group).distinct()


def first_identities(rows: DataFrame, order: list[str], extra_group: list[str] | None = None) -> DataFrame:
    """Each contact number with the identity of its first row by `order`."""
    group = ["customer_contact_number", *(extra_group or [])]
    carried = [c for c in CUSTOMER.attributes if c not in group]
    first = F.min_by(F.struct(*carried), F.struct(*order)).alias("identity")
    return rows.groupBy(*group).agg(first).select(*group, "identity.*")


def raise_on_null_keys(dim: Dimension, member_rows: DataFrame) -> None:
    req = required_columns(dim)
    bad = member_rows.filter(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in req]))
    row = bad.select(*req).limit(1).collect()
    if row:
        raise LoadConflict(f"{dim.table}: a required key column is null in {row[0].asDict()}")


def raise_on_customer_conflicts(member_rows: DataFrame, extra_group: list[str] | None = None) -> None:
    """Two identities on one contact number break the customer key."""
    group = ["customer_contact_number", *(extra_group or [])]
    dup = member_rows.groupBy(*group).count().filter(F.col("count") > 1)
    row = dup.limit(1).collect()
    if row:
        raise LoadConflict(
            f"dim_customer: contact number {row[0]['customer_contact_number']!r} carries "
            f"{row[0]['count']} identities"
        )


def build_dimension(dim: Dimension, silver: DataFrame, first_by: list[str] | None = None) -> DataFrame:
    """Full build: members of all Silver rows, keys 1..n, checked first.

    With `first_by`, a contact number of several identities takes that of
    its first row by these columns; without it, it is a conflict.
    """
    if dim is CUSTOMER and first_by:
        silver = first_identities(silver, first_by)
    found = written(members(dim, silver), dim.table)
    raise_on_null_keys(dim, found)
    if dim is CUSTOMER:
        raise_on_customer_conflicts(found)
    keyed = assign_dense_keys(found, dim.key, 1, stored=True)
    return keyed.select(*dim.columns)
