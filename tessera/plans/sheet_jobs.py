"""Jobs and reports over the landed sheet.

Every job here starts from `<source_dir>/sheet.parquet`. The Silver and Gold
built from a sheet are kept per Spark application and sheet content, so the
reports, counts and dimension views over one sheet share one reload and
one refresh instead of rebuilding the warehouse for each question;
`silver_reload` and `gold_full_refresh` themselves always rebuild.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import is_unshipped
from tessera.operators import calendar as cal
from tessera.operators import reports
from tessera.operators.clean import silver_clean
from tessera.operators.dimensions import CUSTOMER, EMPLOYEE, LOCATION, PRODUCT, build_dimension
from tessera.functions.text import fold
from tessera.plans.full_refresh import SILVER, gold_full_refresh, silver_reload
from tessera.plans.warehouse import GOLD_LABELS, GOLD_NAMES, ROLES, SCHEMAS, Warehouse, read_store
from tessera.schemas import SILVER_SCHEMA
from tessera.session import work_root
from tessera.sources.store import TableStore
from tessera.sources.tables import content_stamp, read_sheet, table_path

_SILVER: dict[tuple, str] = {}
_GOLD: set[str] = set()


def _sheet_stamp(spark: SparkSession, source_dir: str) -> tuple:
    path = table_path(source_dir, "sheet")
    return (spark.sparkContext.applicationId, path, content_stamp(spark, path))


def silver_store(spark: SparkSession, source_dir: str) -> TableStore:
    """A store whose Silver is this folder's sheet, reloaded once per content."""
    stamp = _sheet_stamp(spark, source_dir)
    root = _SILVER.get(stamp)
    if root is None:
        root = work_root(spark, "sheet")
        silver_reload(read_sheet(spark, source_dir), TableStore(spark, root))
        _SILVER[stamp] = root
    return TableStore(spark, root)


def sheet_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The same store once Gold has been refreshed from its Silver."""
    store = silver_store(spark, source_dir)
    if store.root not in _GOLD:
        gold_full_refresh(store.read(SILVER, SILVER_SCHEMA), store)
        _GOLD.add(store.root)
    return store


def sheet_gold(spark: SparkSession, source_dir: str) -> Warehouse:
    return read_store(sheet_store(spark, source_dir), GOLD_NAMES)


def sheet_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return silver_store(spark, source_dir).read(SILVER, SILVER_SCHEMA)


# ----- load jobs ---------------------------------------------------------

def silver_reload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace Silver with the typed copy of the sheet; returns the new Silver."""
    store = TableStore(spark, work_root(spark, "silver"))
    return silver_reload(read_sheet(spark, source_dir), store)


def gold_full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild Silver and all of Gold from the sheet; returns table counts."""
    store = TableStore(spark, work_root(spark, "gold"))
    silver = silver_reload(read_sheet(spark, source_dir), store)
    return gold_full_refresh(silver, store)


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location members of the sheet's Silver, keys 1..n (built on its own)."""
    return build_dimension(LOCATION, sheet_silver(spark, source_dir))


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dimension(CUSTOMER, sheet_silver(spark, source_dir))


def build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dimension(PRODUCT, sheet_silver(spark, source_dir))


def build_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_dimension(EMPLOYEE, sheet_silver(spark, source_dir))


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return cal.build_dim_date(sheet_silver(spark, source_dir))


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of a full refresh, keyed to the dimensions of the same run."""
    return sheet_gold(spark, source_dir).fact


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day range the calendar must cover (typed Silver, not written)."""
    silver = silver_clean(read_sheet(spark, source_dir))
    return cal.date_bounds(silver)


# ----- reports through the sheet's Gold -----------------------------------

def sheet_revenue_by_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    g = sheet_gold(spark, source_dir)
    return reports.revenue_by_continent(g.fact, g.location)


def sheet_monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    g = sheet_gold(spark, source_dir)
    return reports.monthly_sales_trend(g.fact, g.calendar)


def sheet_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    g = sheet_gold(spark, source_dir)
    return reports.top_products(g.fact, g.product)


def sheet_revenue_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    g = sheet_gold(spark, source_dir)
    return reports.revenue_by_department(g.fact, g.employee)


def sheet_shipment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.shipment_status(sheet_gold(spark, source_dir).fact)


def sheet_avg_days_to_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    g = sheet_gold(spark, source_dir)
    return reports.avg_days_to_ship(g.fact, g.calendar)


# ----- layer validation -----------------------------------------------------

def _count_row(df: DataFrame, label: str, null_col=None) -> DataFrame:
    nulls = F.count_if(null_col) if null_col is not None else F.lit(None)
    return df.agg(
        F.lit(label).alias("check_name"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        nulls.cast("long").alias("null_ship_dates"),
    )


def layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows (and unshipped rows) of Bronze, Silver and each Gold table."""
    store = sheet_store(spark, source_dir)
    wh = read_store(store, GOLD_NAMES)
    silver = store.read(SILVER, SILVER_SCHEMA)
    parts = [
        _count_row(read_sheet(spark, source_dir), "Bronze - StagingSales"),
        _count_row(silver, "Silver - CleanedSales", F.col("ship_date").isNull()),
    ]
    for role in ROLES:
        null_col = F.col("ship_date_id").isNull() if role == "fact" else None
        parts.append(_count_row(wh.table(role), GOLD_LABELS[role], null_col))
    return reduce(lambda a, b: a.unionByName(b), parts)


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale rows and unshipped sales per layer, flagged where they differ from Bronze."""
    store = sheet_store(spark, source_dir)
    silver = store.read(SILVER, SILVER_SCHEMA)
    fact = store.read(GOLD_NAMES["fact"], SCHEMAS["fact"])

    def one(df: DataFrame, layer: str, unshipped) -> DataFrame:
        return df.agg(
            F.lit(layer).alias("layer"),
            F.count(F.lit(1)).cast("long").alias("total_rows"),
            F.count_if(unshipped).cast("long").alias("unshipped"),
        )

    layers = (
        one(read_sheet(spark, source_dir), "bronze", is_unshipped(F.col("ship_date")))
        .unionByName(one(silver, "silver", F.col("ship_date").isNull()))
        .unionByName(one(fact, "fact", F.col("ship_date_id").isNull()))
    )
    everything = Window.partitionBy(F.lit(0))
    bronze_rows = F.max(F.when(F.col("layer") == "bronze", F.col("total_rows"))).over(everything)
    bronze_unshipped = F.max(F.when(F.col("layer") == "bronze", F.col("unshipped"))).over(everything)
    return layers.select(
        "layer", "total_rows", "unshipped",
        ((F.col("total_rows") == bronze_rows) & (F.col("unshipped") == bronze_unshipped)).alias("ok"),
    )


def folded_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location members whose keys match regardless of case and trailing spaces.

    The four key columns are folded first; the build is then the ordinary
    one, so a shop spelled two ways becomes one member with the smaller age.
    """
    silver = sheet_silver(spark, source_dir)
    folded = silver.withColumns({c: fold(F.col(c)) for c in LOCATION.natural_key})
    return build_dimension(LOCATION, folded)
