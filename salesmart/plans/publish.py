"""Publishing the star schema: conform, check keys and widths, then publish all tables or none."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from salesmart.operators.checks import dimension_key_sets, key_values
from salesmart.operators.rows import union_by_name
from salesmart.plans import rules
from salesmart.plans.schemas import DIMENSION_KEYS
from salesmart.plans.star import Star
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("key_violations", LongType()),
])

FOREIGN_KEYS = [("date_uuid", "dim_date_times"), ("user_uuid", "dim_users"), ("card_number", "dim_card_details"),
                ("store_code", "dim_store_details"), ("product_code", "dim_products")]


def _too_wide(df: DataFrame) -> F.Column:
    """How many of the row's values are longer than their declared width."""
    wide = F.lit(0)
    for column, limit in rules.DECLARED_WIDTHS.items():
        if column in df.columns:
            wide = wide + F.when(F.length(column) > F.lit(limit), 1).otherwise(0)
    return wide


def _touch(df: DataFrame) -> F.Column:
    """An aggregate that reads every column, so any unparsable value fails the check job."""
    return F.max(F.xxhash64(*[F.col(c) for c in df.columns]))


def _kept(touch: F.Column) -> F.Column:
    """Zero, computed from ``touch`` so the optimizer cannot drop the aggregate that reads every column."""
    return F.coalesce(touch * F.lit(0), F.lit(0))


def star_checks(star: Star) -> DataFrame:
    """One row per published table: rows and key (and width) violations.

    A dimension's violations are rows whose key is null or shared with another row; the
    fact's are rows whose non-null foreign key has no dimension row, once per column.
    Each value longer than its declared text width counts against its table.
    """
    tables = star.as_published()
    parts = []
    for name, key in DIMENSION_KEYS.items():
        df = tables[name]
        per_key = df.groupBy(key).agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(_too_wide(df)).alias("_wide"),
            _touch(df).alias("_t"))
        parts.append(per_key.agg(
            F.sum("_n").cast("long").alias("row_count"),
            (F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))), F.lit(0))
             + F.coalesce(F.sum("_wide"), F.lit(0))
             + _kept(F.max("_t"))).cast("long").alias("key_violations"),
        ).select(F.lit(name).alias("table_name"), "row_count", "key_violations"))
    fact = tables["orders_table"]
    fact_total = fact.agg(F.count(F.lit(1)).alias("row_count"), _kept(_touch(fact)).alias("key_violations")).select(
        F.lit("orders_table").alias("table_name"), "row_count", F.col("key_violations").cast("long"))
    # All five foreign keys from one pass over the fact: counted per (column, value), then
    # anti-joined to the dimension keys.
    values = key_values(fact, [column for column, _dim in FOREIGN_KEYS])
    keys = dimension_key_sets({column: tables[dim] for column, dim in FOREIGN_KEYS})
    orphans = (values.where(F.col("key_value").isNotNull()).join(keys, ["column_name", "key_value"], "left_anti")
               .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("key_violations")))
    fact_checked = union_by_name([
        fact_total,
        orphans.select(F.lit("orders_table").alias("table_name"), F.lit(0).cast("long").alias("row_count"),
                       "key_violations"),
    ]).groupBy("table_name").agg(F.sum("row_count").cast("long").alias("row_count"),
                                 F.sum("key_violations").cast("long").alias("key_violations"))
    return union_by_name([*parts, fact_checked])


def build_star_schema(spark: SparkSession, star: Star, warehouse: Warehouse) -> DataFrame:
    """Check the star, and publish all six tables together only if no table has a violation.

    Every check runs before any write. The checks read every column, so a value that no
    rule can parse stops the job before anything is written. Publishing is repeatable:
    a rerun publishes a new version of all six tables, and output of a run that stopped
    part-way is never published (see ``Warehouse``).
    """
    rows = [(r.table_name, int(r.row_count), int(r.key_violations)) for r in star_checks(star).collect()]
    stale = warehouse.unpublished(["dim_users", "dim_card_details", "dim_store_details", "dim_products",
                                   "orders_table", "dim_date_times"])
    for name, versions in stale.items():
        if versions:
            log.warning("ignoring %d unpublished version(s) of %s left by a stopped run", len(versions), name)
    if all(violations == 0 for _n, _c, violations in rows):
        warehouse.publish(star.as_published())
    else:
        log.warning("star schema not published: %s", [r for r in rows if r[2]])
    return spark.createDataFrame(sorted(rows), CHECK_SCHEMA)


def publish_table(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Publish one table (replacing the earlier copy) and return the published rows."""
    warehouse.publish({name: df})
    return warehouse.table(name)
