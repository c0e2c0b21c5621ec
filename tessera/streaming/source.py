"""Delivered extract files as a Structured Streaming source.

A delivery may be large, so its lines lie in a folder of Parquet files that
many tasks write and read. Once the folder is complete, it is announced: a
small Parquet file in the landing folder names it. The stream follows these
announcements, so it never sees half a delivery. After a restart it replays
a micro-batch with exactly the same announcements, which is what makes the
idempotent sinks exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import EXTRACT_LINES_SCHEMA

# Announcement files taken into one micro-batch at most; a backlog is worked
# off in batches of this many, each applied in arrival order.
FILES_PER_TRIGGER = 32


def announce(folders: DataFrame, landing_dir: str) -> None:
    """Tell the streams of complete deliveries; `folders` has their paths as `folder`."""
    folders.select("folder").coalesce(1).write.mode("append").parquet(landing_dir)


def announcements(
    spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """The folders of arriving deliveries, oldest announcement first."""
    return (
        spark.readStream.schema("folder string")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def run_until_drained(
    arriving: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_location: str
) -> None:
    """Process every delivery announced by now in micro-batches, then stop.

    `handle(lines, batch_id)` gets the lines of a micro-batch's deliveries;
    progress is kept in `checkpoint_location`, so a rerun resumes after the
    last committed batch and replays an uncommitted one.
    """

    def read(batch: DataFrame, batch_id: int) -> None:
        folders = sorted({row.folder for row in batch.collect()})  # one short row per delivery
        if folders:
            handle(arriving.sparkSession.read.schema(EXTRACT_LINES_SCHEMA).parquet(*folders), batch_id)

    query = (
        arriving.writeStream.foreachBatch(read)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
