"""The star stored by join key: reports join it without a shuffle."""

from __future__ import annotations

from salesmart.plans.sales import sales_by_year_month
from salesmart.plans.star import RawTables, Star
from salesmart.plans.stored import store_star_by_date, stored_star
from salesmart.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_no_exchange_below_the_join_of_orders_and_dates(spark, tmp_path):
    star = Star.from_raw(RawTables.read(spark, data_dir("odd")))
    warehouse = Warehouse(spark, str(tmp_path / "published"))
    store_star_by_date(star, warehouse, buckets=3)
    # Another session has to find the tables by their folders alone.
    spark.catalog.clearCache()
    for table in spark.catalog.listTables():
        if "_by_date_" in table.name:
            spark.sql(f"DROP TABLE {table.name}")
    report = sales_by_year_month(stored_star(warehouse, star))
    lines = report._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    at = next(i for i, line in enumerate(lines) if "Join [date_uuid" in line)
    below = [line for line in lines[at + 1:] if line.strip()]
    below = below[:next((i for i, line in enumerate(below) if depth(line) <= depth(lines[at])), len(below))]
    assert sum("Bucketed: true" in line for line in below) == 2 and not any("Exchange" in line for line in below)
    assert sorted(map(str, report.collect())) == sorted(map(str, sales_by_year_month(star).collect()))
