"""Parquet tables of one warehouse below a root folder.

Two kinds of table:

* append tables (bronze, silver event tables, logs, facts) are plain Parquet
  folders that only ever grow, written with Spark's file committer;
* snapshot tables (master data, feature and segment tables, bronze flags) are
  replaced whole.  A replacement is written to a new snapshot folder and only
  becomes visible once its commit marker exists, so readers see either the old
  or the new content, never an empty or half-written table.

Reading an absent table gives an empty DataFrame of the table's schema.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from adega import schemas

SNAPSHOTS = "_snapshots"
COMPACT_FILES = 1000


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hadoop_path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        return self._hadoop_path(path).getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        return self._fs(path).exists(self._hadoop_path(path))

    def _list(self, path: str) -> list[str]:
        fs = self._fs(path)
        p = self._hadoop_path(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- snapshot tables -----------------------------------------------------
    def _current_snapshot(self, name: str) -> str | None:
        base = f"{self.path(name)}/{SNAPSHOTS}"
        for version in reversed(self._list(base)):
            candidate = f"{base}/{version}"
            if self._exists(f"{candidate}/_SUCCESS"):
                return candidate
        return None

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new whole content of ``name``; visible on commit."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path(name)}/{SNAPSHOTS}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def extend(self, df: DataFrame, name: str) -> None:
        """Add rows to the current content of a snapshot table, which the first call creates.

        Once a table has ``COMPACT_FILES`` files, its content is written anew in fewer.
        """
        current = self._current_snapshot(name)
        if current is None:
            self.replace(df, name)
            return
        df.write.mode("append").parquet(current)
        if self._fs(current).getContentSummary(self._hadoop_path(current)).getFileCount() >= COMPACT_FILES:
            self.replace(self.read(name), name)

    # -- append tables -------------------------------------------------------
    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Add rows to a table, also to one that was replaced whole in between."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._current_snapshot(name) or self.path(name))

    # -- reading -------------------------------------------------------------
    def exists(self, name: str) -> bool:
        if self._current_snapshot(name):
            return True
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def read(self, name: str, defaults: dict[str, str] | None = None) -> DataFrame:
        """The table's content; columns that older files of an append table lack have their declared default, or that of ``defaults``."""
        snapshot = self._current_snapshot(name)
        schema = schemas.schema_of(name, defaults)
        if snapshot:
            return self.spark.read.parquet(snapshot)
        if self._exists(f"{self.path(name)}/_SUCCESS"):
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            return reader.parquet(self.path(name))
        if schema is None:
            raise KeyError(f"table {name} is absent and has no registered schema")
        return self.spark.createDataFrame([], schema)
