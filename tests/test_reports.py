"""Report behaviour that the cross-check SQL does not cover: estimates, groups, order and plans."""

from __future__ import annotations

import math

import pytest
from collections import Counter

from pyspark.sql import functions as F

from salesmart.plans import customers, jobs, reports, sales
from salesmart.plans.star import RawTables, Star
from tests.compare import normalise
from tests.conftest import data_dir
from tests.test_operators import union_find_groups


def star(spark, sample="odd"):
    return Star.from_raw(RawTables.read(spark, data_dir(sample)))


def test_distinct_buyer_estimates_within_five_percent(spark):
    s = star(spark)
    est = {(r.year, r.month): r.buyers_estimate for r in sales.approx_distinct_buyers_by_month(s).collect()}
    dated = s.orders.where(F.col("user_uuid").isNotNull()).join(s.dates, "date_uuid")
    exact = {(r.year, r.month): r.n for r in
             dated.groupBy("year", "month").agg(F.count_distinct("user_uuid").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_values_near_the_exact_rank(spark):
    s = star(spark)
    got = {r.store_type: r for r in sales.approx_sale_value_quantiles(s).collect()}
    lines = (s.orders.join(s.products.select("product_code", "product_price"), "product_code")
             .join(s.stores.select("store_code", "store_type"), "store_code")
             .select("store_type", (F.col("product_quantity") * F.col("product_price")).alias("v"))
             .where(F.col("v").isNotNull()))
    groups = {}
    for r in lines.collect():
        groups.setdefault(r.store_type, []).append(r.v)
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[key], col)
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters(spark):
    s = star(spark)
    got = {r.product_code: r.units_estimate for r in sales.approx_top_products(s).collect()}
    units = (s.orders.where(F.col("product_code").isNotNull() & F.col("product_quantity").isNotNull())
             .groupBy("product_code").agg(F.sum("product_quantity").alias("u")))
    exact = {r.product_code: r.u for r in units.collect()}
    total = sum(exact.values())
    assert {p for p, u in exact.items() if u >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.009 * total and abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_shared_card_groups_match_union_find(spark):
    s = star(spark)
    pairs = [(r.user_uuid, r.card_number) for r in
             s.orders.where(F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull())
             .select("user_uuid", "card_number").distinct().collect()]
    component = union_find_groups(pairs)
    members = Counter(component.values())
    cards = {}
    for user, card in pairs:
        cards.setdefault(component[user], set()).add(card)
    expected = {(u, g, members[g], len(cards[g])) for u, g in component.items() if members[g] >= 2}
    got = {tuple(r) for r in customers.shared_card_user_groups(s).collect()}
    assert got == expected


def test_forecast_has_one_row_per_store_type(spark):
    s = star(spark, "sf0.001")
    rows = sales.monthly_sales_forecast(s).collect()
    types = {r.store_type for r in s.stores.select("store_type").distinct().collect()}
    assert {r.store_type for r in rows} <= types and len(rows) == len({r.store_type for r in rows})
    assert all(r.forecast_sales >= 0 and 1 <= r.month <= 12 and r.history_months > 24 for r in rows)


def test_top_k_reports_are_ordered(spark):
    s = star(spark)
    months = reports.top_sales_months(s).collect()
    assert len(months) == 6
    assert [r.total_sales for r in months] == sorted((r.total_sales for r in months), reverse=True)
    localities = reports.top_localities(s).collect()
    keys = [(-r.total_no_stores, r.locality is None, r.locality or "") for r in localities]
    assert keys == sorted(keys)


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalise(tuple(r) for r in jobs.sales_by_store(spark, folder).collect()))
            results.append(normalise(tuple(r) for r in jobs.sale_gaps(spark, folder).collect()))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_reports_run_without_python_workers(spark):
    folder = data_dir("sf0.001")
    for name in ("top_sales_months", "sales_by_store", "user_lifetime_value", "sale_gaps", "late_order_audit"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_forecast_matches_least_squares_by_hand(spark):
    import numpy as np

    s = star(spark, "sf0.001")
    got = {r.store_type: r for r in sales.monthly_sales_forecast(s).collect()}
    lines = (s.orders.join(s.products.select("product_code", "product_price"), "product_code")
             .join(s.dates.select("date_uuid", "year", "month"), "date_uuid")
             .join(s.stores.select("store_code", "store_type"), "store_code")
             .select("store_type", (F.col("year") * 12 + F.col("month") - 1).alias("m"),
                     (F.col("product_quantity") * F.col("product_price")).alias("v")).collect())
    first, last = min(r.m for r in lines), max(r.m for r in lines)
    history = {}
    for r in lines:
        if r.v is not None:
            history.setdefault(r.store_type, {}).setdefault(r.m, 0.0)
            history[r.store_type][r.m] += float(r.v)
    for store_type, months in history.items():
        xs = np.arange(first, last + 1)
        ys = np.array([months.get(int(x), 0.0) for x in xs])
        slope, intercept = np.polyfit(xs, ys, 1)
        expected = max(intercept + slope * (last + 1), 0.0)
        assert got[store_type].forecast_sales == pytest.approx(expected, rel=1e-6, abs=1e-6)
        assert (got[store_type].year * 12 + got[store_type].month - 1) == last + 1


def test_scans_read_only_the_columns_a_report_uses(spark):
    import re

    plan = jobs.top_sales_months(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    schemas = dict(re.findall(r"(\w+)\.parquet.*?ReadSchema: struct<([^>]*)>", plan))
    assert set(schemas) == {"orders_table", "date_details", "product_details"}
    assert set(re.findall(r"(\w+):", schemas["orders_table"])) == {"date_uuid", "product_code", "product_quantity"}
    assert set(re.findall(r"(\w+):", schemas["product_details"])) == {"product_price", "category", "product_code"}
    assert "PushedFilters: [In(time_period" in plan or "PushedFilters: [IsNotNull(time_period), In(time_period" in plan


def small_star(spark, months):
    """A star whose fact has one order per (year, month, quantity) given; every product costs 1.00."""
    orders = spark.createDataFrame(
        [(f"d{i}", "u", "4111111111111111", True, "s", "p", q) for i, (_y, _m, q) in enumerate(months)],
        "date_uuid string, user_uuid string, card_number string, valid_card_number boolean, store_code string, "
        "product_code string, product_quantity smallint")
    dates = spark.createDataFrame([("12:00:00", m, y, 1, "Midday", f"d{i}") for i, (y, m, _q) in enumerate(months)],
                                  "timestamp string, month int, year int, day int, time_period string, date_uuid string")
    products = spark.sql("SELECT 'p' AS product_code, CAST(1 AS DECIMAL(12,2)) AS product_price")
    return Star(users=None, cards=None, stores=None, products=products, orders=orders, dates=dates)


def test_best_month_compares_with_its_own_year(spark):
    # 2001's second-best month (5) equals 2002's best; only the any-year variant keeps it.
    s = small_star(spark, [(2001, 1, 9), (2001, 2, 5), (2002, 1, 5), (2002, 2, 3)])
    own = {(r.year, r.month) for r in reports.best_month_per_year(s).collect()}
    anyyear = {(r.year, r.month) for r in reports.best_month_per_year_any_year(s).collect()}
    assert own == {(2001, 1), (2002, 1)}
    assert anyyear == {(2001, 1), (2001, 2), (2002, 1)}


def test_three_forms_of_the_gap_between_sales_agree(spark):
    s = star(spark)
    telescoped = {r.year: r.actual_time_taken for r in reports.avg_time_between_sales(s, limit=1000).collect()}
    gaps = jobs.sale_gaps(spark, data_dir("odd"))
    by_year = {r.y: r.mean for r in gaps.groupBy(F.year("moment").alias("y"))
               .agg(F.avg("gap_seconds").alias("mean")).collect()}
    ordered = sorted((r.moment for r in gaps.collect()))
    direct = {}
    for a, b in zip(ordered, ordered[1:]):
        direct.setdefault(a.year, []).append((b - a).total_seconds())
    assert set(telescoped) == set(by_year)
    for year, mean in telescoped.items():
        expected = sum(direct[year]) / len(direct[year]) if year in direct else None
        assert (mean is None and expected is None) or mean == pytest.approx(expected, rel=1e-12)
        assert (by_year[year] is None and mean is None) or by_year[year] == pytest.approx(mean, rel=1e-12)


def test_next_sale_is_found_without_a_single_partition_window(spark):
    from salesmart.operators.ordered import with_next_row

    df = spark.range(1000).selectExpr("id", "id % 7 AS v")
    plan = with_next_row(df, ["v", "id"], ["id"], ranges=4)._jdf.queryExecution().executedPlan().toString()
    # The row-level window runs per range; only the table of range firsts (four rows) is unpartitioned.
    assert "hashpartitioning(_range" in plan
    assert plan.count("SinglePartition") <= 1
