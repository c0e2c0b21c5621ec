"""Loading each arriving delivery into the published warehouse as it lands.

Every micro-batch is applied with the batch incremental load, whose load
record is published together with the batch's members and sales. A
replayed micro-batch finds its deliveries recorded and skips them, so no
delivery is applied twice and the stream ends with the same warehouse as
one batch load over all deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import incremental as inc
from tessera.plans.warehouse import PUBLISHED_NAMES
from tessera.sources.store import TableStore
from tessera.streaming.source import FILES_PER_TRIGGER, announcements, run_until_drained


def run_incremental_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint_location: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
    names: dict[str, str] = PUBLISHED_NAMES,
) -> TableStore:
    """Apply every delivery announced by now to the warehouse in `store`."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        inc.load_deliveries(store, lines, names)

    run_until_drained(announcements(spark, landing_dir, files_per_trigger), handle, checkpoint_location)
    return store
