"""Incremental loads: the merge does not depend on batch order, and appends are idempotent."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.plans.cleaning import clean_orders, clean_users
from salesmart.plans.incremental import append_order_batch, merge_user_batch, read_order_fact, upsert_users
from salesmart.plans.star import RawTables
from salesmart.sources.warehouse import Warehouse
from tests.conftest import data_dir


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_user_merge_is_independent_of_batch_order(spark):
    users = RawTables.read(spark, data_dir("odd")).legacy_users
    # Three batches covering the whole table, split by ranges of the row index.
    batches = [users.where(F.col("index") < 500), users.where(F.col("index").between(500, 999)),
               users.where(F.col("index") >= 1000)]

    def merged(order):
        current = None
        for i in order:
            current = merge_user_batch(current, batches[i])
        return current

    forward, backward, again = merged([0, 1, 2]), merged([2, 1, 0]), merged([0, 1, 2, 1, 0])
    assert rows(forward) == rows(backward) == rows(again)
    assert forward.count() == clean_users(users).select("user_uuid").distinct().count()


def test_a_small_merge_leaves_most_files_as_they_were(spark, tmp_path):
    users = RawTables.read(spark, data_dir("odd")).legacy_users
    warehouse = Warehouse(spark, str(tmp_path / "published"))
    assert upsert_users(warehouse, users.where("index < 0"), buckets=8).count() == 0
    upsert_users(warehouse, users.where("index <> 700"), buckets=8)
    before = warehouse.part_paths("dim_users_merged")
    few = upsert_users(warehouse, users.where("index = 700"), buckets=8)
    after = warehouse.part_paths("dim_users_merged")
    assert len(before) == 8 and sum(before[name] != after[name] for name in after) == 1
    assert rows(few) == rows(merge_user_batch(None, users)) == rows(warehouse.table("dim_users_merged"))
    with pytest.raises(ValueError):
        upsert_users(warehouse, users, buckets=4)


def test_order_appends_are_idempotent(spark, tmp_path):
    raw = RawTables.read(spark, data_dir("odd")).orders_table
    fact = str(tmp_path / "fact")
    halves = [raw.where(F.col("index") < 6000), raw.where(F.col("index") >= 6000)]
    for batch in halves + halves[:1] + halves:
        append_order_batch(spark, batch, fact, block_size=1000)
    got = read_order_fact(spark, fact)
    assert rows(got) == rows(clean_orders(raw, keep_index=True).select(*got.columns))


def test_a_batch_adds_one_file_to_each_block(spark, tmp_path):
    raw = RawTables.read(spark, data_dir("odd")).orders_table.where("index < 4000")
    for batch in (raw.where("index % 2 = 0"), raw.where("index % 2 = 1")):
        append_order_batch(spark, batch.repartition(8), str(tmp_path / "fact"), block_size=1000)
    assert len(list(tmp_path.glob("fact/index_block=*"))) == 4
    assert len(list(tmp_path.glob("fact/*/*.parquet"))) == 8
