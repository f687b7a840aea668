"""Publishing the star: checks run before any write; nothing is published when a value cannot be parsed."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from salesmart.plans.publish import build_star_schema
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.plans.star import RawTables, Star
from salesmart.sources.warehouse import Warehouse
from tests.conftest import data_dir


def raw_with_bad_user(spark):
    raw = RawTables.read(spark, data_dir("sf0.001"))
    # A made-up user whose join date no accepted format reads.
    bad = spark.createDataFrame([(10**9, "X", "Y", "1970-01-01", None, None, None, None, "GB", None, "someday",
                                  "00000000-0000-0000-0000-000000000000")], RAW_SCHEMAS["legacy_users"])
    tables = raw.as_dict()
    tables["legacy_users"] = tables["legacy_users"].unionByName(bad)
    return RawTables(**tables)


def test_unparsable_value_stops_the_publish_before_any_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(PySparkException):
        build_star_schema(spark, Star.from_raw(raw_with_bad_user(spark)), warehouse)
    assert warehouse.current_paths() == {}
    assert all(not warehouse.unpublished_versions(name) for name in Star.from_raw(raw_with_bad_user(spark))
               .as_published())


def clean_star(spark):
    """The sample star with repeated dimension keys and orphan fact keys taken out."""
    raw = Star.from_raw(RawTables.read(spark, data_dir("sf0.001")))
    keys = {"users": "user_uuid", "cards": "card_number", "stores": "store_code", "products": "product_code",
            "dates": "date_uuid"}
    dims = {name: getattr(raw, name).where(f"{key} IS NOT NULL").dropDuplicates([key]) for name, key in keys.items()}
    orders = raw.orders
    for name, key in keys.items():
        orders = orders.join(dims[name].select(key), key, "left_semi")
    return Star(orders=orders, **dims)


def test_clean_star_publishes_all_six_and_reruns_identically(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    star = clean_star(spark)
    first = build_star_schema(spark, star, warehouse).collect()
    assert all(r.key_violations == 0 for r in first)
    paths = warehouse.current_paths()
    assert set(paths) == set(star.as_published())
    counts = {name: spark.read.parquet(path).count() for name, path in paths.items()}
    second = build_star_schema(spark, star, warehouse).collect()
    assert second == first
    assert warehouse.current_paths() != paths
    assert {name: warehouse.table(name).count() for name in paths} == counts


def test_violations_block_the_publish(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    rows = build_star_schema(spark, Star.from_raw(RawTables.read(spark, data_dir("odd"))), warehouse).collect()
    assert any(r.key_violations > 0 for r in rows)
    assert warehouse.current_paths() == {}


def test_unparsed_values_names_the_bad_raw_text(spark):
    from salesmart.plans import quality

    raw = raw_with_bad_user(spark)
    tables = raw.as_dict()
    # A made-up product whose weight has an unknown unit and whose price is not a number.
    bad_product = spark.createDataFrame([(10**9, "n", "£abc", "3lb", "pets", "1", "2001-01-01", "u", "Removed", "P")],
                                        RAW_SCHEMAS["product_details"])
    tables["product_details"] = tables["product_details"].unionByName(bad_product)
    got = {tuple(r) for r in quality.unparsed_values(RawTables(**tables)).collect()}
    assert got == {("legacy_users", "join_date", "someday", 1), ("product_details", "weight", "3lb", 1),
                   ("product_details", "product_price", "£abc", 1)}


def test_raw_rows_minus_dropped_rows_equal_published_rows(spark):
    from pyspark.sql import functions as F

    from salesmart.plans import quality
    from salesmart.plans.schemas import PUBLISHED_NAMES

    raw = RawTables.read(spark, data_dir("odd"))
    star = Star.from_raw(raw).as_published()
    dropped = {r.table_name: r.n for r in quality.dropped_rows(raw).groupBy("table_name")
               .agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, df in raw.as_dict().items():
        assert df.count() - dropped.get(name, 0) == star[PUBLISHED_NAMES[name]].count(), name
