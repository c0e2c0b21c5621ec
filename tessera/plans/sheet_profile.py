"""Profiling jobs over the landed sheet, run before cleaning to find defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import profile
from tessera.plans.sheet_jobs import sheet_silver
from tessera.schemas import (
    DESCRIPTIVE_TEXT_COLUMNS,
    NUMERIC_COLUMNS,
    SHEET_COLUMNS,
    TEXT_COLUMNS,
    TEXT_WIDTHS,
)
from tessera.sources.tables import read_sheet

# Low-cardinality descriptive columns whose full value lists are reviewed.
LOW_CARDINALITY = [
    "continent", "country_or_state", "pc_make", "storage_type", "storage_capacity",
    "ram", "sales_person_department", "payment_method", "channel", "priority",
]


def profile_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_text(read_sheet(spark, source_dir), TEXT_COLUMNS)


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.profile_numeric(read_sheet(spark, source_dir), NUMERIC_COLUMNS)


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.distinct_values(read_sheet(spark, source_dir), LOW_CARDINALITY)


def find_padded_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.find_padded_text(read_sheet(spark, source_dir), DESCRIPTIVE_TEXT_COLUMNS)


def check_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.check_domains(read_sheet(spark, source_dir), TEXT_WIDTHS)


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.approx_cardinality(read_sheet(spark, source_dir), SHEET_COLUMNS)


def unshipped_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.unshipped_tokens(read_sheet(spark, source_dir))


def find_duplicate_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.find_duplicate_sales(sheet_silver(spark, source_dir))


def customer_contact_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.customer_contact_conflicts(read_sheet(spark, source_dir))


def find_unstable_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.find_unstable_attributes(read_sheet(spark, source_dir))
