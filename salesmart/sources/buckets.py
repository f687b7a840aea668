"""Published tables kept in hash buckets of a key, so that a merge rewrites only the buckets it touches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import path_exists
from salesmart.sources.warehouse import Warehouse

#: Choose as many buckets as give each about 250 MB when the table is full-grown; a table keeps its number.
BUCKETS = 32


class BucketedTables:
    """Tables of a ``Warehouse`` whose rows are dealt over ``count`` buckets by ``key``, each published on its own."""

    def __init__(self, warehouse: Warehouse, key: str, count: int = BUCKETS):
        self.warehouse, self.key, self.count = warehouse, key, count

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold keys of these rows."""
        return sorted(r["_bucket"] for r in rows.select(self._bucket().alias("_bucket")).distinct().collect())

    def rows(self, table: str, buckets: Iterable[int]) -> DataFrame | None:
        """The published rows of some buckets; None if they hold none."""
        parts = self.warehouse.part_paths(table)
        if any(not name.endswith(f"-of-{self.count}") for name in parts):
            raise ValueError(f"table {table!r} has another number of buckets than {self.count}")
        paths = [path for b in buckets if (path := parts.get(f"{b}-of-{self.count}"))]
        return self.warehouse.spark.read.parquet(*paths) if paths else None

    def write(self, table: str, rows: DataFrame, buckets: Iterable[int], version: str) -> dict[str, str]:
        """Write the new rows of these buckets; returns the paths to commit. Buckets without rows lose theirs."""
        path = f"{self.warehouse.root}/{table}/v={version}"
        rows.withColumn("_bucket", self._bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(path)
        folders = {b: f"{path}/_bucket={b}" for b in buckets}
        return {f"{table}/{b}-of-{self.count}": folder if path_exists(self.warehouse.spark, folder) else ""
                for b, folder in folders.items()}
