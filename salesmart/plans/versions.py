"""What changed between two published versions of the star."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.schemas import DIMENSION_KEYS
from salesmart.session import scratch_path
from salesmart.sources.warehouse import Warehouse

CHANGES = "star_changes"

#: Bloom filters for joins of tables of any size. With 8 MB each, they let few of the other rows pass for tens of millions of keys.
EARLY_FILTERS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                 "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1t",
                 "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                 "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**23),
                 "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**23),
                 "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**26),
                 "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**26)}


@contextmanager
def early_filters(spark: SparkSession) -> Iterator[None]:
    """Joins run within drop most rows without a partner before they are shuffled; the session's settings are as before afterwards."""
    before = {key: spark.conf.get(key, None) for key in EARLY_FILTERS}
    try:
        for key, value in EARLY_FILTERS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _marks(columns: list[str]) -> list[Column]:
    """Two hashes that tell rows apart by all their values; hashes alone would skip nulls."""
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    return [F.xxhash64(*columns, nulls).alias("_h1"), F.xxhash64(nulls, F.lit(1), *columns).alias("_h2")]


def rows_left(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that stay when equal rows of both tables cancel one for one: side, copies and the row.

    Only hashes of all rows are shuffled. The tables are then read again for the rows that are left.
    """
    columns = old.columns
    marked = [df.select(*_marks(columns), F.lit(n).alias("_n")) for df, n in ((old, 1), (new, -1))]
    net = marked[0].union(marked[1]).groupBy("_h1", "_h2").agg(F.sum("_n").alias("_n")).where("_n <> 0")
    path = scratch_path(old.sparkSession, "row-differences")
    net.write.parquet(path)
    net = old.sparkSession.read.parquet(path)

    def left(df: DataFrame, side: str, own: Column) -> DataFrame:
        rows = df.select(F.struct(*columns).alias("row"), *_marks(columns)).join(net.where(own), ["_h1", "_h2"])
        return rows.groupBy("_h1", "_h2").agg(F.first("row").alias("row"), F.first(F.abs("_n")).alias("copies")).select(
            F.lit(side).alias("side"), "copies", "row")

    return left(old, "old", F.col("_n") > 0).union(left(new, "new", F.col("_n") < 0))


def table_changes(old: DataFrame, new: DataFrame, key: str | None) -> DataFrame:
    """Added, removed and changed rows: change, copies, columns (those that differ), old and new as JSON.

    A row is changed if it is the only one left of its non-null key on either side. Without a
    key nothing is changed, only added or removed.
    """
    columns, as_json = old.columns, lambda c: F.to_json(c, {"ignoreNullFields": "false"})
    path = scratch_path(old.sparkSession, "rows-left")
    left = rows_left(old, new)
    with early_filters(old.sparkSession):
        left.write.parquet(path)
    left = old.sparkSession.read.parquet(path)
    none = F.lit(None).cast("string")
    alone = []
    if key:
        of = F.col(f"row.{key}")
        count = lambda side: F.sum(F.when(F.col("side") == side, F.col("copies")).otherwise(0)) == 1
        pick = lambda side: F.first(F.when(F.col("side") == side, F.col("row")), ignorenulls=True)
        pairs = left.where(of.isNotNull()).groupBy(of.alias("_key")).agg(
            (count("old") & count("new")).alias("_pair"), pick("old").alias("o"), pick("new").alias("n")).where("_pair")
        differ = F.array_compact(F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in columns]))
        alone = [pairs.select(F.lit("changed").alias("change"), F.lit(1).cast("long").alias("copies"), differ.alias("columns"),
                              as_json("o").alias("old"), as_json("n").alias("new"))]
        left = left.join(pairs.select("_key"), of == F.col("_key"), "left_anti")
    is_old = F.col("side") == "old"
    others = left.select(F.when(is_old, "removed").otherwise("added").alias("change"), "copies",
                         F.array().cast("array<string>").alias("columns"), F.when(is_old, as_json("row")).otherwise(none).alias("old"),
                         F.when(~is_old, as_json("row")).otherwise(none).alias("new"))
    return reduce(DataFrame.union, alone, others)


def compare_star_versions(warehouse: Warehouse, older: str, newer: str) -> DataFrame:
    """Publish every changed row between two versions of the star, and count them.

    Versions are those that ``Warehouse.versions`` lists. One row per table, change (added,
    removed, changed) and, for changed rows, column that differs.
    """
    spark = warehouse.spark
    before, after = warehouse.current_paths(older), warehouse.current_paths(newer)
    tables = [*DIMENSION_KEYS, "orders_table"]
    changes = reduce(DataFrame.union, [
        table_changes(spark.read.parquet(before[name]), spark.read.parquet(after[name]), DIMENSION_KEYS.get(name)).select(
            F.lit(name).alias("table_name"), "*") for name in tables])
    warehouse.publish({CHANGES: changes})
    return warehouse.table(CHANGES).select("table_name", "change", "copies", F.explode_outer("columns").alias("column_name")).groupBy(
        "table_name", "change", "column_name").agg(F.sum("copies").alias("rows"))
