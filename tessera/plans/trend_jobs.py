"""Jobs that follow published sales, prices, backlogs and customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import summaries, timeline
from tessera.operators.clean import silver_clean
from tessera.operators.differences import multiset_difference
from tessera.operators.dimensions import PRODUCT
from tessera.plans import history, warehouse_runs
from tessera.plans import incremental as inc
from tessera.plans.full_refresh import clear_warehouse
from tessera.plans.warehouse import PUBLISHED_NAMES, published_paths, read_published
from tessera.schemas import FACT_COLUMNS
from tessera.session import work_root
from tessera.sources.store import TableStore
from tessera.sources.tables import read_extract_lines, read_sheet, stored


def price_against_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each published sale against the latest earlier market price that the sheet has for its product."""
    wh = read_published(spark, source_dir)
    silver = silver_clean(read_sheet(spark, source_dir)).filter("pc_market_price IS NOT NULL AND purchase_date IS NOT NULL")
    daily = silver.groupBy(*PRODUCT.natural_key, "purchase_date").agg(F.min("pc_market_price").alias("pc_market_price"))
    prices = daily.join(wh.product.select("product_id", *PRODUCT.natural_key), list(PRODUCT.natural_key))
    return timeline.price_against_market(wh.fact, prices)


def peak_open_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeline.peak_open_orders(read_published(spark, source_dir).fact)


def shop_revenue_28_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeline.shop_revenue(read_published(spark, source_dir).fact, 28)


def shared_customers_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that every two quarters share, from one stored summary per quarter."""
    return summaries.shared_customers(stored(summaries.customers_by_quarter(read_published(spark, source_dir).fact), "quarter-customers"))


def price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical and high sale prices of each period, from one stored summary per day."""
    return summaries.price_percentiles(stored(summaries.prices_by_day(read_published(spark, source_dir).fact), "day-prices"))


def history_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers' details over time, with the sales made under each."""
    wh = read_published(spark, source_dir)
    delivered = stored(inc.silver_rows(inc.classify_lines(read_extract_lines(spark, source_dir))), "delivered-sales")
    return history.sales_by_version(*history.history_warehouse(wh.fact, wh.customer, delivered))


def publication_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repairing the warehouse changes in its sales."""
    values = [c for c in FACT_COLUMNS if c != "sale_id"]
    return multiset_difference(read_published(spark, source_dir).fact, warehouse_runs.repair_warehouse(spark, source_dir), values)


def gold_clear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Empty a warehouse filled with the published tables; rows removed and next keys per table."""
    store = TableStore(spark, work_root(spark, "clear"))
    inc.ensure_published(store, published_paths(source_dir))
    return clear_warehouse(store, PUBLISHED_NAMES)
