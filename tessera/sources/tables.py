"""Reading the source tables of a data folder (one Parquet file or folder each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.schemas import EXTRACT_LINES_SCHEMA, SHEET_FIELDS
from tessera.session import work_root


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed sheet (Bronze), columns in source order with Bronze types."""
    df = read_table(spark, source_dir, "sheet")
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in SHEET_FIELDS])


def read_extract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    df = read_table(spark, source_dir, "extract_lines")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EXTRACT_LINES_SCHEMA.fields])


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows of `df` as a Parquet table in the cluster's shared checkpoint folder."""
    path = f"{work_root(df.sparkSession, label)}/rows.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def content_stamp(spark: SparkSession, path: str) -> tuple[int, int]:
    """(total bytes, latest modification time) of a file or folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, size, latest = fs.listFiles(p, True), 0, 0
    while files.hasNext():
        status = files.next()
        size += int(status.getLen())
        latest = max(latest, int(status.getModificationTime()))
    return size, latest
