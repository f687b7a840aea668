"""Erasing customers: their data leaves every published copy of the same run, their orders stay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs
from salesmart.plans.erasure import expired_users
from salesmart.plans.oracles import oracle_queries
from salesmart.session import path_exists
from salesmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_shorter_keeping_matches_plain_sql(spark, sample, tmp_path):
    folder = data_dir(sample)
    sql = oracle_queries()["erase_inactive_customers"].replace("3650", "400")
    assert_same_rows(jobs.erase_inactive_customers(spark, folder, 400, Warehouse(spark, str(tmp_path))), folder, sql)


def test_no_copy_of_the_run_holds_erased_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    star = jobs._star(spark, data_dir("sf0.001"))
    gone = {r.user_uuid for r in expired_users(star.orders, star.dates, 400).collect()}
    assert gone
    other = Warehouse(spark, str(tmp_path)).publish({"dim_users": star.users})
    rows = {r.table_name: r for r in jobs.erase_inactive_customers(spark, data_dir("sf0.001"), 400, warehouse).collect()}
    assert rows["orders_table"].cleared_rows > 0 and rows["dim_users"].erased_rows > 0
    for name in ("dim_users", "orders_table"):
        assert warehouse.table(name).where(F.col("user_uuid").isin(*gone)).count() == 0
        copies = {r.path for r in warehouse._commits().where(F.col("table_name") == name).collect() if path_exists(spark, r.path)}
        assert copies == {warehouse.current_paths()[name]} | ({other[name]} if name in other else set())
    sales = ["date_uuid", "store_code", "product_code", "product_quantity"]
    assert warehouse.table("orders_table").select(sales).exceptAll(star.orders.select(sales)).isEmpty()
