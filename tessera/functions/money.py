"""Exact money aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_average(total: Column, count: Column, scale: int = 6, precision: int = 14) -> Column:
    """total / count in decimal arithmetic, rounded half up to `scale` places.

    Spark's `avg` of a decimal goes through doubles; this stays decimal.
    """
    return F.round(total / count.cast("decimal(20,0)"), scale).cast(f"decimal({precision},{scale})")
