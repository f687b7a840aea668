"""Published tables: all-or-nothing publishing of several tables, repeatable after a stop.

Each publish writes every table into a new version folder under ``<root>/<table>/`` and
only then appends one commit record naming all of them to ``<root>/_commits``. Readers
follow the newest commit, so a run that stops part-way leaves version folders that no
commit names and that no reader ever sees; the next run simply publishes again. Earlier
versions stay where they are until an operator removes them; ``remove_earlier`` removes only
those that the same object wrote.

A table can also consist of parts that are replaced one by one: each is committed under the
table's name, a slash and its own, and one with an empty path is no longer there.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.session import path_exists

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("table_name", StringType()),
    StructField("path", StringType()),
])


class Warehouse:
    """Tables published under one root folder on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _commits(self) -> DataFrame:
        """Every commit record; none before the first publish."""
        path = f"{self.root}/_commits"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).json(path)

    def new_version(self) -> str:
        """A fresh version name; names sort in creation order."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"

    def write_version(self, name: str, df: DataFrame, version: str) -> str:
        """Write one table's new version folder without publishing it."""
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def commit(self, paths: Mapping[str, str], version: str) -> None:
        """Publish written versions together with one small commit file."""
        rows = [(version, name, path) for name, path in paths.items()]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(f"{self.root}/_commits"))

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write every table, then publish them all at once; returns the published paths."""
        version = self.new_version()
        paths = {name: self.write_version(name, df, version) for name, df in tables.items()}
        self.commit(paths, version)
        return paths

    def unpublished(self, names) -> dict[str, list[str]]:
        """``unpublished_versions`` for several tables."""
        return {name: self.unpublished_versions(name) for name in names}

    def versions(self) -> list[str]:
        """All published versions, oldest first."""
        return sorted(r.version for r in self._commits().select("version").distinct().collect())

    def current_paths(self, version: str | None = None) -> dict[str, str]:
        """Published path of every table, from the newest commit naming it (up to a version, if given)."""
        commits = self._commits() if version is None else self._commits().where(F.col("version") <= version)
        newest = commits.groupBy("table_name").agg(F.max_by("path", "version").alias("path"))
        return {row.table_name: row.path for row in newest.collect()}

    def remove_earlier(self, names: Iterable[str]) -> list[str]:
        """Delete the tables' earlier published copies that this object wrote; returns the paths of all others still there."""
        current = set(self.current_paths().values())
        rows = self._commits().where(F.col("table_name").isin(*names)).select("path").distinct().collect()
        left = []
        for path in sorted({row.path for row in rows} - current):
            if path in self._written:
                target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
                self._written.remove(path)
            elif path_exists(self.spark, path):
                left.append(path)
        return left

    def part_paths(self, name: str) -> dict[str, str]:
        """Path of every part that a table has or had, by the part's name; empty for those no longer there."""
        return {part[len(name) + 1:]: path for part, path in self.current_paths().items() if part.startswith(f"{name}/")}

    def table(self, name: str) -> DataFrame:
        """The published table, or all its parts."""
        paths = self.current_paths()
        found = [paths[name]] if name in paths else [path for path in self.part_paths(name).values() if path]
        if not found:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.parquet(*found)

    def unpublished_versions(self, name: str) -> list[str]:
        """Version folders of a table that no commit names: output of runs that stopped part-way."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        fs = folder.getFileSystem(conf)
        if not fs.exists(folder):
            return []
        committed = [row.path for row in self._commits().where(F.col("table_name") == name).select("path").collect()]
        found = [str(status.getPath()) for status in fs.listStatus(folder) if status.isDirectory()]
        qualified = {str(fs.makeQualified(jvm.org.apache.hadoop.fs.Path(p))) for p in committed}
        return sorted(p for p in found if p not in qualified)
