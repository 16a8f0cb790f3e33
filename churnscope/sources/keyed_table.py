"""Keyed current-state tables on plain Parquet, updated by merges.

Each merge writes a complete new version folder ``v=<n>``; a version counts
only once Spark's committer has written its ``_SUCCESS`` marker, so a merge
that dies half-way leaves the previous version current. Merging version n
again (a retried stream batch) is skipped, which makes stream merges keyed
by batch id exactly-once. Readers always take the highest committed version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def is_committed(self, version: int) -> bool:
        fs, marker = self._fs_path(f"{self._version_path(version)}/_SUCCESS")
        return fs.exists(marker)

    def newest_version(self, before: int | None = None) -> int | None:
        """The highest committed version, below ``before`` when given."""
        fs, root = self._fs_path(self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        versions = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
        return next((v for v in versions if (before is None or v < before) and self.is_committed(v)), None)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def current(self, before: int | None = None) -> DataFrame:
        """Latest committed version (below ``before`` when given), or an empty table."""
        version = self.newest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))

    def merge(self, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], version: int) -> bool:
        """Write version ``version`` = combine(previous version, updates). Returns False
        when that version is already committed (a replayed batch)."""
        if self.is_committed(version):
            return False
        merged = combine(self.current(before=version), updates)
        merged.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self._version_path(version))
        return True
