"""Monthly totals corrected batch by batch, with figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.streaming.orders import run_to_end, start_dedup_orders_ingest

BATCH = "product_code string, year int, month int, product_quantity int, product_price decimal(12,2), listing boolean"


def sold(product, year, month, quantity):
    return product, year, month, quantity, None, False


def listed(product, price):
    return product, None, None, None, Decimal(price), True


def test_a_batch_of_new_orders_saves_its_own_changes_only(spark, tmp_path):
    values = {"index": "id % 70", "level_0": "id"}
    fields = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as `{f.name}`" for f in RAW_SCHEMAS["orders_table"].fields]
    spark.range(100).selectExpr(*fields).write.parquet(f"{tmp_path}/orders")
    run_to_end(start_dedup_orders_ingest(spark, f"{tmp_path}/orders", f"{tmp_path}/fact", f"{tmp_path}/checkpoint"))
    assert spark.read.parquet(f"{tmp_path}/fact").count() == 70
    assert [*tmp_path.glob("checkpoint/state/0/*/*.changelog")] and not [*tmp_path.glob("checkpoint/state/0/*/1.zip")]
