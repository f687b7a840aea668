"""Every version of each user's details, kept as batches of legacy rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.cleaning import clean_users
from salesmart.plans.schemas import USER_COLUMNS
from salesmart.sources.buckets import BUCKETS, BucketedTables
from salesmart.sources.warehouse import Warehouse

DETAILS = [c for c in USER_COLUMNS if c != "user_uuid"]


def user_versions(rows: DataFrame) -> DataFrame:
    """Versions of every user from cleaned rows with their ``index``: a row that changes nothing starts none.

    ``to_index`` is null for the current version. Repeated rows are merged before a
    user's rows come together.
    """
    by_index = Window.partitionBy("user_uuid").orderBy("index", *DETAILS)
    details = F.struct(*DETAILS)
    kept = rows.where(F.col("user_uuid").isNotNull()).select("index", *USER_COLUMNS).distinct()
    starts = kept.withColumn("_before", F.lag(details).over(by_index)).where(~details.eqNullSafe(F.col("_before")))
    return starts.select("user_uuid", F.row_number().over(by_index).alias("version"),
                         F.col("index").alias("from_index"), F.lead("index").over(by_index).alias("to_index"), *DETAILS)


def load_user_history(warehouse: Warehouse, batch: DataFrame, table: str = "dim_user_history",
                      buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch of raw legacy rows into the published history.

    The cleaned rows are kept in a table of their own, from which versions are derived: a late
    batch can then split a version that looked unbroken, and a batch that comes again changes
    nothing. Both tables lie in hash buckets of the user key, published together, and only
    buckets with users of the batch are read and written again.
    """
    store, seen = BucketedTables(warehouse, "user_uuid", buckets), f"{table}_rows"
    incoming = clean_users(batch, keep_index=True).where("user_uuid is not null").distinct()
    touched, version = store.touched(incoming), warehouse.new_version()
    if touched:
        before = store.rows(seen, touched)
        rows = incoming if before is None else before.unionByName(incoming).distinct()
        paths = store.write(seen, rows, touched, version)
        written = warehouse.spark.read.parquet(*filter(None, paths.values()))
        warehouse.commit(paths | store.write(table, user_versions(written), touched, version), version)
    versions = store.rows(table, range(buckets))
    return user_versions(incoming) if versions is None else versions
