"""Raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.boilerplate import drop_boilerplate
from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.near_copies import drop_near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.shared import written
from tessera.llm.toxicity import drop_toxic
from tessera.sources.tables import read_table

# Each takes (spark, docs, source_dir) and gets what its predecessor kept.
STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate_lines", drop_boilerplate),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name)
    return docs
