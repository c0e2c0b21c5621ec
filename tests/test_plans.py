"""Plan shape and invariants: no Python in tasks, no cartesian products, totals kept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import reports
from tessera.plans import extract_jobs, sheet_jobs, sheet_profile, warehouse_jobs
from tessera.plans.warehouse import read_published

READ_ONLY = [
    (warehouse_jobs, n) for n in [
        "revenue_by_continent", "revenue_by_continent_folded", "monthly_sales_trend", "top_products",
        "revenue_by_department", "shipment_status", "avg_days_to_ship", "check_not_null",
        "check_unique_keys", "check_foreign_keys", "orphan_fact_rows", "calendar_gaps",
        "calendar_attribute_check", "folded_key_collisions", "duplicate_fact_batches",
        "customer_retention", "open_orders_by_month", "sales_cube",
    ]
] + [
    (sheet_profile, n) for n in [
        "profile_text", "profile_numeric", "distinct_values", "find_duplicate_sales", "find_padded_text",
        "find_unstable_attributes", "check_domains", "unshipped_tokens", "approx_column_cardinality",
        "customer_contact_conflicts",
    ]
] + [
    (extract_jobs, n) for n in [
        "extract_quarantine_summary", "find_bad_casts", "redelivered_files", "merge_ignored_changes",
    ]
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("module,name", READ_ONLY, ids=[n for _, n in READ_ONLY])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, module, name):
    df = getattr(module, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"


def test_scans_read_only_needed_columns(spark, sf01):
    df = warehouse_jobs.revenue_by_continent(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<location_id:bigint,sale_price:decimal(10,2)>" in plan
    assert "partial_count" in plan  # aggregated before the shuffle


def test_rows_unshipped_and_revenue_conserved_to_the_fact(spark, sf01):
    silver = sheet_jobs.sheet_silver(spark, sf01).filter("purchase_date IS NOT NULL")
    fact = sheet_jobs.build_fact_sales(spark, sf01)
    s = silver.agg(F.count(F.lit(1)), F.count_if(F.col("ship_date").isNull()), F.sum("sale_price")).first()
    f = fact.agg(F.count(F.lit(1)), F.count_if(F.col("ship_date_id").isNull()), F.sum("sale_price")).first()
    assert tuple(s) == tuple(f)
    keys = fact.agg(F.min("sale_id"), F.max("sale_id"), F.count_distinct("sale_id")).first()
    assert tuple(keys) == (1, f[0], f[0])


def test_calendar_from_a_full_refresh_has_no_gap(spark, sf01):
    cal = sheet_jobs.build_dim_date(spark, sf01)
    row = cal.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert (row["hi"] - row["lo"]).days + 1 == row["n"]


def test_few_missing_keys_go_to_the_sales(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orphans = warehouse_jobs.orphan_fact_rows(spark, sf001)
        plan = orphans._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_sales_are_found_by_a_hash(spark, sf001):
    plan = sheet_profile.find_duplicate_sales(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (_h#" in plan


def test_redelivered_lines_are_reduced_before_they_meet_their_deliveries(spark, sf001):
    plan = extract_jobs.redelivered_files(spark, sf001)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 1 and "line_no" not in joins[0]
    top = plan.children().head()
    assert "line_no" not in str(top.children().apply(1).output())


def test_cube_moves_only_totals_of_its_levels(spark, sf001):
    wh = read_published(spark, sf001)
    cube = reports.sales_cube(wh.fact, wh.location, wh.calendar, task_sales=40)
    after_levels, found, _ = cube._jdf.queryExecution().executedPlan().toString().partition("Generate")
    assert found and after_levels.count("Exchange") == 1
    whole = reports.sales_cube(wh.fact, wh.location, wh.calendar)
    assert sorted(map(str, cube.collect())) == sorted(map(str, whole.collect()))
