"""Incremental loads: appending order batches idempotently and merging user batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.cleaning import clean_orders, clean_users
from salesmart.plans.schemas import USER_COLUMNS
from salesmart.session import path_exists
from salesmart.sources.buckets import BUCKETS, BucketedTables
from salesmart.sources.warehouse import Warehouse

BLOCK = "index_block"


def append_order_batch(spark: SparkSession, batch: DataFrame, fact_path: str, block_size: int = 1_000_000) -> None:
    """Clean a batch of raw order rows and append those whose ``index`` is not yet published.

    The published fact itself records which indexes are in: it is partitioned by
    ``index_block`` (index divided by ``block_size``), and only the blocks the batch
    touches are read to find the indexes already there, so the check costs the batch's
    range, not the whole fact. Within a batch every row is kept, copies included; a batch
    loaded again adds nothing.
    """
    cleaned = clean_orders(batch, keep_index=True).withColumn(
        BLOCK, F.floor(F.col("index") / F.lit(block_size)).cast("long"))
    bounds = cleaned.agg(F.min(BLOCK).alias("lo"), F.max(BLOCK).alias("hi")).first()
    if bounds.lo is None:
        return
    fresh = cleaned
    if path_exists(spark, fact_path):
        seen = (spark.read.parquet(fact_path).where(F.col(BLOCK).between(bounds.lo, bounds.hi))
                .select("index").distinct())
        fresh = cleaned.join(seen, "index", "left_anti")
    # Each block's rows are gathered first, so that a batch adds one file to each, not one per task.
    fresh.repartition(BLOCK).write.mode("append").partitionBy(BLOCK).parquet(fact_path)


def read_order_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The incrementally loaded fact, with ``index`` first and without the block column."""
    return spark.read.parquet(fact_path).drop(BLOCK)


def newest_rows(rows: DataFrame) -> DataFrame:
    """One cleaned row per user key: that with the largest ``index``.

    The winner is chosen by an aggregation (combined per task before the shuffle), so a
    user key with very many rows does not gather them in one task.
    """
    others = [c for c in USER_COLUMNS if c != "user_uuid"]
    best = rows.groupBy("user_uuid").agg(F.max(F.struct("index", *others)).alias("_w"))
    return best.select(F.col("_w.index").alias("index"), *[F.col(f"_w.{c}").alias(c) for c in others],
                       "user_uuid").select("index", *USER_COLUMNS)


def merge_user_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Users after merging a batch of raw legacy rows: one row per user key, largest ``index`` winning.

    Merging the same batch again changes nothing, and the result does not depend on the order
    batches arrive in.
    """
    incoming = clean_users(batch, keep_index=True)
    return newest_rows(incoming if current is None else current.select(*incoming.columns).unionByName(incoming))


def upsert_users(warehouse: Warehouse, batch: DataFrame, table: str = "dim_users_merged",
                 buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch into the published users table (updating matched keys, inserting new ones).

    The table is kept in hash buckets of the user key. Only those with users of the batch are
    read and written again; the files of all others stay as they are.
    """
    store = BucketedTables(warehouse, "user_uuid", buckets)
    touched = store.touched(clean_users(batch, keep_index=True))
    if touched:
        version = warehouse.new_version()
        merged = merge_user_batch(store.rows(table, touched), batch)
        warehouse.commit(store.write(table, merged, touched, version), version)
    users = store.rows(table, range(buckets))
    return merge_user_batch(None, batch) if users is None else users
