"""Continuous landing of arriving extract files: staging and quarantine rows.

Each micro-batch (one or more whole deliveries) is parsed with its own
deliveries' headers, exactly as the batch landing does, and its staging
and quarantine rows are published together under the batch id. A replayed
batch finds its rows already published and adds nothing, so every line
lands exactly once across any number of stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import LANDED_SCHEMA, QUARANTINE_SCHEMA
from tessera.sources.extract import parse_deliveries
from tessera.sources.store import TableStore
from tessera.streaming.source import FILES_PER_TRIGGER, announcements, run_until_drained

STAGING = "staging"
QUARANTINE = "quarantine"


def land_batch(store: TableStore, lines: DataFrame, tag: str) -> None:
    if store.published_segment(STAGING, tag) is not None:
        return
    parsed = parse_deliveries(lines).persist()
    try:
        staging = store.write_segment(
            STAGING, parsed.filter(F.col("reason").isNull()).select(*LANDED_SCHEMA.names), name=tag
        )
        quarantine = store.write_segment(
            QUARANTINE,
            parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names),
            name=tag,
        )
        store.publish(append={STAGING: [staging], QUARANTINE: [quarantine]})
    finally:
        parsed.unpersist()


def run_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> TableStore:
    """Land every delivery announced by now; resumable from its checkpoint."""
    store = TableStore(spark, store_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(store, batch, f"batch{batch_id:010d}")

    run_until_drained(announcements(spark, landing_dir, files_per_trigger), handle, checkpoint_location)
    return store


def staging_rows(store: TableStore) -> DataFrame:
    return store.read(STAGING, LANDED_SCHEMA)


def quarantine_rows(store: TableStore) -> DataFrame:
    return store.read(QUARANTINE, QUARANTINE_SCHEMA)
