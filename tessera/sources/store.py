"""A folder of tables that are published together.

Each table is a list of immutable Parquet folders ("segments"). A numbered
manifest names the segments of every table; publishing writes the new
segments first and then the next manifest under a temporary name, renamed
into place in one step. Readers take the highest manifest, so they see all
tables of one publication or none of it, and a failed job leaves the last
publication readable and unchanged. Appending to a large fact adds a segment
instead of rewriting the table, and existing Parquet folders (a warehouse
exported elsewhere) can be published by reference without a copy.

The file system is reached through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFESTS = "_published"
SEGMENTS = "_segments"


@dataclass
class Publication:
    version: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    # Small facts about the tables kept with them, e.g. the next free key.
    meta: dict = field(default_factory=dict)


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._fs_of(self.root)
        self._jvm = jvm

    # ----- reading -------------------------------------------------------
    def current(self) -> Publication:
        mdir = self._Path(f"{self.root}/{MANIFESTS}")
        if not self._fs.exists(mdir):
            return Publication(0, {})
        versions = []
        for status in self._fs.listStatus(mdir):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                versions.append(int(name[:-5]))
        if not versions:
            return Publication(0, {})
        latest = max(versions)
        stream = self._fs.open(self._Path(f"{self.root}/{MANIFESTS}/{latest:010d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        body = json.loads(text)
        return Publication(
            latest, {k: list(v) for k, v in body["tables"].items()}, dict(body.get("meta", {}))
        )

    def has(self, table: str) -> bool:
        return table in self.current().tables

    def read(self, table: str, schema: T.StructType, publication: Publication | None = None) -> DataFrame:
        pub = publication or self.current()
        paths = pub.tables.get(table, [])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def file_sizes(self, table: str, publication: Publication | None = None) -> list[int]:
        """Bytes of each data file that a reader of the table opens."""
        sizes = []
        for path in (publication or self.current()).tables.get(table, []):
            files = self._fs_of(path).listFiles(self._Path(path), True)
            while files.hasNext():
                status = files.next()
                if not status.getPath().getName().startswith(("_", ".")):
                    sizes.append(int(status.getLen()))
        return sizes

    def _fs_of(self, path: str):
        return self._Path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    # ----- writing -------------------------------------------------------
    def new_segment(self, table: str) -> str:
        return f"{self.root}/{SEGMENTS}/{uuid.uuid4().hex}/{table}"

    def published_segment(self, table: str, name: str) -> str | None:
        """The published segment of `table` written under `name`, if any."""
        marker = f"/{SEGMENTS}/{name}-"
        for path in self.current().tables.get(table, []):
            if marker in path:
                return path
        return None

    def write_segment(self, table: str, df: DataFrame, name: str | None = None) -> str:
        """Write `df` as a new segment and return its path.

        With `name` (for example a stream's batch id), a segment already
        published under that name is returned instead of writing again, so
        replaying the same input adds nothing. An attempt that was written
        but never published stays unreferenced; nothing is deleted.
        """
        if name is not None:
            done = self.published_segment(table, name)
            if done is not None:
                return done
            path = f"{self.root}/{SEGMENTS}/{name}-{uuid.uuid4().hex}/{table}"
        else:
            path = self.new_segment(table)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return path

    def write_segments(self, table: str, df: DataFrame, by: str) -> tuple[str, dict[int, str]]:
        """Write `df` once, as one segment per value of its whole-number column `by`.

        Returns the folder that holds all of them, which Spark reads with the
        column, and the path of each value's segment, which has the others.
        """
        path = self.new_segment(table)
        df.hint("rebalance", by).write.mode("errorifexists").option("compression", "zstd").partitionBy(by).parquet(path)
        folders = [status.getPath() for status in self._fs_of(path).listStatus(self._Path(path)) if status.isDirectory()]
        return path, {int(f.getName().split("=")[1]): f"{path}/{f.getName()}" for f in folders if "=" in f.getName()}

    def publish(
        self,
        replace: dict[str, list[str]] | None = None,
        append: dict[str, list[str]] | None = None,
        expected_version: int | None = None,
        meta: dict | None = None,
    ) -> Publication:
        """Make one new publication from the current one.

        `replace` swaps a table's segment list, `append` extends it (a segment
        already listed is not listed twice, so replaying a publish of the same
        segments changes nothing). `meta` entries replace those of the same
        name. Raises if
        another publication appeared since `expected_version` (one writer at
        a time is assumed; this only detects a second one).
        """
        pub = self.current()
        if expected_version is not None and pub.version != expected_version:
            raise RuntimeError(
                f"publication {pub.version} appeared while a job expected {expected_version}"
            )
        tables = {k: list(v) for k, v in pub.tables.items()}
        for name, paths in (replace or {}).items():
            tables[name] = list(paths)
        for name, paths in (append or {}).items():
            listed = tables.get(name, [])
            tables[name] = listed + [p for p in paths if p not in listed]
        merged_meta = dict(pub.meta)
        merged_meta.update(meta or {})
        new_version = pub.version + 1
        body = json.dumps(
            {"version": new_version, "tables": tables, "meta": merged_meta}, sort_keys=True, default=str
        )
        mdir = f"{self.root}/{MANIFESTS}"
        self._fs.mkdirs(self._Path(mdir))
        tmp = self._Path(f"{mdir}/.{new_version:010d}.{uuid.uuid4().hex}.tmp")
        final = self._Path(f"{mdir}/{new_version:010d}.json")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish version {new_version} under {self.root}")
        return Publication(new_version, tables, merged_meta)
