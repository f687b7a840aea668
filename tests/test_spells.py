"""Trading spells: from a stream in any order as from whole tables, and at the edge of the gap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from salesmart.plans.spells import join_spells, start_trading_spells, store_trading_spells, stretch_spells, with_breaks
from salesmart.plans.star import RawTables, Star
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import run_to_end
from tests.conftest import data_dir


def test_an_order_exactly_one_gap_later_starts_a_spell(spark):
    start = datetime(2020, 1, 1)
    seconds = [0, 99, 198, 298, 400, 3000, 3001, 6000]  # gap 100; stretches end at multiples of 3,000
    moments = spark.createDataFrame([("s", start + timedelta(seconds=s), 1) for s in seconds], "store_code string, moment timestamp_ntz, orders long")
    found = with_breaks(join_spells(stretch_spells(moments.withColumn("sales", F.lit(None).cast("decimal(38,2)")), 100), 100)).orderBy("spell_start")
    at = lambda moment: int((moment - start).total_seconds())
    assert [(at(r.spell_start), at(r.spell_end), r.orders, r.break_seconds) for r in found.collect()] == [
        (0, 198, 3, None), (298, 298, 1, 100), (400, 400, 1, 102), (3000, 3001, 2, 2600), (6000, 6000, 1, 2999)]


def test_stream_in_reverse_order_equals_whole_tables(spark, tmp_path):
    raw = RawTables.read(spark, data_dir("odd"))
    star, warehouse = Star.from_raw(raw), Warehouse(spark, str(tmp_path / "published"))
    source = str(tmp_path / "orders")
    for part in (2, 0, 1):
        raw.orders_table.where(F.col("index") % 3 == part).write.mode("append").parquet(source)
        run_to_end(start_trading_spells(spark, source, star, warehouse, str(tmp_path / "progress"), buckets=2))
    expected = store_trading_spells(star)
    assert sorted(map(str, with_breaks(warehouse.table("trading_spells")).collect())) == sorted(map(str, expected.collect()))
