"""The sales fact: key lookups, date roles, build and append.

A sale finds its members by natural key (customer: contact number only).
Lookups are left joins, so a missing member shows up as a NULL key that the
not-null check rejects instead of silently dropping the sale. When the
dimension is a published one, the lookup side is first cut down to the
keys the new sales carry and reduced to one row per natural key, so a
dirty dimension holding a key twice can never multiply sales and an
append touches only the members it needs. Date keys are computed from
the day itself (yyyyMMdd); the calendar covers every day by construction
and the foreign-key check proves it.

Small dimensions go first so the wide fact is shuffled as little as
possible; adaptive execution turns a lookup into a broadcast when the
dimension's runtime size is under the broadcast threshold and splits the
hot members (the online shop, the walk-in customer) when it is not.

A full build moves every sale once for each large dimension. There the
natural keys travel as digests of eight bytes, chosen so that no two members
share one, and a task keeps its members in memory instead of sorting its
sales, which would spill.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.dates import day_key
from tessera.operators.dimensions import CUSTOMER, EMPLOYEE, LOCATION, PRODUCT, Dimension
from tessera.operators.keys import assign_dense_keys
from tessera.schemas import FACT_COLUMNS, FACT_MEASURES

# Lookup order: smallest dimensions first.
LOOKUP_ORDER = [EMPLOYEE, PRODUCT, LOCATION, CUSTOMER]


def lookup_side(dim: Dimension, dim_df: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """The members a lookup needs, one row per lookup key.

    With `sales`, the dimension is first reduced to the keys those sales
    carry (semi join, sales keys as the build side), and a key held twice
    by a dirty dimension resolves to its smallest surrogate key. Without
    it the dimension is used as is (it is unique by construction).
    """
    keys = list(dim.lookup)
    if sales is None:
        return dim_df.select(dim.key, *keys)
    wanted = sales.select(*keys).distinct()
    reduced = dim_df.select(dim.key, *keys).join(wanted, keys, "left_semi")
    return reduced.groupBy(*keys).agg(F.min(dim.key).alias(dim.key))


def lookup_keys(sales: DataFrame, dims: dict[str, DataFrame], wanted: DataFrame | None = None) -> DataFrame:
    """Add the four member keys.

    `wanted`: rows with the natural keys of `sales`, for dimensions that may
    repeat keys; they are cut down to these.
    """
    out = sales
    for dim in LOOKUP_ORDER:
        side = lookup_side(dim, dims[dim.entity], wanted)
        out = out.join(side, list(dim.lookup), "left")
    return out


def digest(dim: Dimension, seed: int) -> Column:
    """The natural key as a number."""
    return F.xxhash64(F.lit(seed), *dim.lookup)


def distinct_seed(dims: dict[str, DataFrame]) -> int:
    """The first seed under which all members of a dimension have different digests (their natural keys must differ)."""
    for seed in count():
        digests = [dims[d.entity].select(F.lit(i).alias("dim"), digest(d, seed).alias("digest")) for i, d in enumerate(LOOKUP_ORDER)]
        shared = reduce(DataFrame.unionByName, digests).groupBy("dim", "digest").count().filter("count > 1")
        if shared.isEmpty():
            return seed


def find_members(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Replace the natural keys of all sales by the keys of their members, which hold each natural key once."""
    seed = distinct_seed(dims)
    natural = {c for dim in LOOKUP_ORDER for c in dim.lookup}
    out = sales.select(*[c for c in sales.columns if c not in natural], *[digest(d, seed).alias(d.table) for d in LOOKUP_ORDER])
    for dim in LOOKUP_ORDER:
        side = dims[dim.entity].select(dim.key, digest(dim, seed).alias(dim.table))
        if dim is not EMPLOYEE:  # the others grow with the sales
            side = side.hint("shuffle_hash")
        out = out.join(side, dim.table, "left").drop(dim.table)
    return out


def fact_rows(sales_with_keys: DataFrame, *carried: str) -> DataFrame:
    """Project a keyed sale to the fact layout (sale_id must be present), followed by the `carried` columns."""
    return sales_with_keys.select(
        "sale_id",
        "location_id",
        "customer_id",
        "product_id",
        "employee_id",
        day_key(F.col("purchase_date")).alias("purchase_date_id"),
        day_key(F.col("ship_date")).alias("ship_date_id"),
        *FACT_MEASURES,
        *carried,
    ).select(*FACT_COLUMNS, *carried)


def build_fact(silver: DataFrame, dims: dict[str, DataFrame], stable: bool = False) -> DataFrame:
    """One fact row per Silver sale with a purchase date; sale_id 1..n.

    Sales are numbered once they carry member keys, so the files that
    fix their order don't hold the long natural keys. `stable=True`
    declares that `silver` already replays with fixed partitions (a
    checkpoint), so sale ids are assigned first, without another.
    """
    dated = silver.filter(F.col("purchase_date").isNotNull())
    keys = {c for dim in LOOKUP_ORDER for c in dim.lookup}
    used = dated.select(*[c for c in dated.columns if c in keys | {"purchase_date", "ship_date", *FACT_MEASURES}])
    if stable:
        return fact_rows(find_members(assign_dense_keys(used, "sale_id", 1, stable=True), dims))
    keyed = fact_rows(find_members(used, dims).withColumn("sale_id", F.lit(None))).drop("sale_id")
    return assign_dense_keys(keyed, "sale_id", 1).select(*FACT_COLUMNS)


def append_rows(
    batch_rows: DataFrame,
    dims: dict[str, DataFrame],
    first_sale_id: int,
    batch_col: str = "batch_order",
) -> DataFrame:
    """New fact rows for valid batch rows with their batch, sale ids ascending batch after batch."""
    numbered = assign_dense_keys(batch_rows, "sale_id", first_sale_id, group_by=batch_col)
    return fact_rows(lookup_keys(numbered, dims, wanted=batch_rows), batch_col)
