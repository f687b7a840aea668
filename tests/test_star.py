"""Cleaning rules, the star and SQL over it."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.operators.checks import fitted_width, width_violations
from salesmart.operators.columns import add_column, add_missing_column, cast_columns, column_text_to_bool, rename_column
from salesmart.plans import cleaning, reports
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.plans.star import RawTables, Star, sql_over_tables
from tests.conftest import data_dir

TOP_MONTHS_SQL = """
SELECT CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38,2)) AS total_sales, d.month
FROM orders_table o JOIN dim_date_times d ON o.date_uuid = d.date_uuid
JOIN dim_products p ON o.product_code = p.product_code
GROUP BY d.month ORDER BY total_sales DESC NULLS FIRST, d.month LIMIT 6
"""


def test_sql_over_published_tables_matches_dataframe_report(spark):
    star = Star.from_raw(RawTables.read(spark, data_dir("sf0.001")))
    by_sql = sql_over_tables(spark, star.as_published(), TOP_MONTHS_SQL).collect()
    assert by_sql == reports.top_sales_months(star).collect()


def test_users_clean_back_to_known_values(spark):
    # Made-up legacy rows: a GGB code, a junk row, a NULL row, a null country and an upper-case key.
    rows = [
        (1, "Ann", "Lee", "1968 October 16", "Co", "a@x.example", "1 Road\nTown", "UK", "GGB", "(020) 7946 0000",
         "2001/02/03", "ABCDEF12-1234-1234-1234-123456789ABC"),
        (2, "J", "K", None, None, None, None, None, "ABCDE12345", None, None, None),
        (3, "J", "K", None, None, None, None, None, "NULL", None, None, None),
        (4, "Bo", "Ng", "16 October 1968", "Co", None, None, "DE", None, "+49 30 1234567", "October 2001 3", "u"),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["legacy_users"])
    got = {r.first_name: r for r in cleaning.clean_users(raw).collect()}
    assert set(got) == {"Ann", "Bo"}
    ann = got["Ann"]
    assert ann.country_code == "GB" and ann.address == "1 Road, Town" and ann.phone_number == "02079460000"
    assert str(ann.date_of_birth) == "1968-10-16" and str(ann.join_date) == "2001-02-03"
    assert ann.user_uuid == "abcdef12-1234-1234-1234-123456789abc"
    assert got["Bo"].country_code is None and got["Bo"].phone_number is None


def test_cards_merge_question_mark_copies(spark):
    rows = [("?4111111111111111", "01/30", "VISA 16 digit", "2020-01-02", 1),
            ("4111111111111111", "01/30", "VISA 16 digit", "2020-01-02", 2),
            ("card_number", "expiry_date", "card_provider", "date_payment_confirmed", 3),
            ("0004111111111111111", "01/30", "VISA 19 digit", None, 3)]
    cards = cleaning.clean_cards(spark.createDataFrame(rows, RAW_SCHEMAS["card_details"])).collect()
    assert sorted(c.card_number for c in cards) == ["0004111111111111111", "4111111111111111"]
    assert all(c.valid_card_number for c in cards)


def test_unparsable_date_stops_the_load(spark):
    rows = [("12:00:00", "2", "2001", "30", "Midday", "a"), ("12:00:00", "x", "2001", "1", "Midday", "b")]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["date_details"])
    with pytest.raises(PySparkException):
        cleaning.clean_date_times(raw).collect()
    kept = cleaning.clean_date_times(raw.where(F.col("date_uuid") == "a")).first()
    assert (kept.year, kept.month, kept.day) == (2001, 2, 30)


def test_junk_rows_are_dropped_before_strict_parses(spark):
    rows = [(0, "1 Road", "N/A", "NULL", "N/A", "x", "S-0", "ABCDEFGHIJ", "not a date", "Local", "GB", "Europe"),
            (1, "2 Road", "-0.5", None, "51.5", "Town", "S-1", "3n9", "2001-1-2", "Local", "GB", "eeEurope")]
    got = cleaning.clean_stores(spark.createDataFrame(rows, RAW_SCHEMAS["store_details"])).collect()
    assert len(got) == 1 and got[0].staff_numbers == 39 and got[0].continent == "Europe"
    assert got[0].longitude == pytest.approx(-0.5)


def test_column_operators(spark):
    df = spark.createDataFrame([("a", "Still_avaliable", "7")], "x string, removed string, n string")
    assert add_column(df, "flag", F.lit(True), 1).columns == ["x", "flag", "removed", "n"]
    assert add_missing_column(df, "x", "int").columns == df.columns
    assert rename_column(df, "absent", "y").columns == df.columns
    assert column_text_to_bool(df, "removed", "Still_avaliable").first().removed is True
    assert cast_columns(df, {"n": "SMALLINT"}).schema["n"].dataType.typeName() == "short"
    with pytest.raises(ValueError):
        cast_columns(df, {"n": "MONEY"})
    with pytest.raises(PySparkException):
        cast_columns(spark.createDataFrame([("40000",)], "n string"), {"n": "SMALLINT"}).collect()


def test_width_checks(spark):
    df = spark.createDataFrame([("abc",), ("abcdef",), (None,)], "w string")
    assert [tuple(r) for r in width_violations(df, {"w": 4}).collect()] == [("w", "abcdef", 6)]
    assert fitted_width(None) == 1 and fitted_width(6) == 6


def test_reports_over_the_published_star(spark, tmp_path):
    from salesmart.sources.warehouse import Warehouse

    raw_star = Star.from_raw(RawTables.read(spark, data_dir("sf0.001")))
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.publish(raw_star.as_published())
    published = Star.published(warehouse)
    assert reports.top_sales_months(published).collect() == reports.top_sales_months(raw_star).collect()


def test_leading_zero_option_on_both_sides(spark):
    cards = spark.createDataFrame([("0004111111111111111", "01/30", "VISA 19 digit", None, 1)],
                                  RAW_SCHEMAS["card_details"])
    assert cleaning.clean_cards(cards).first().card_number == "0004111111111111111"
    stripped = cleaning.clean_cards(cards, strip_leading_zeros=True).first()
    assert stripped.card_number == "4111111111111111" and stripped.valid_card_number
    orders = spark.createDataFrame([(0, 0, "D", None, None, "U", "0004111111111111111", "s", "p", None, 1)],
                                   RAW_SCHEMAS["orders_table"])
    assert cleaning.clean_orders(orders, strip_leading_zeros=True).first().card_number == "4111111111111111"
    products = spark.createDataFrame([(0, "n", "£1.00", "1kg", "pets", "0012345678905", "2001-01-01", "u",
                                       "Removed", "P")], RAW_SCHEMAS["product_details"])
    assert cleaning.clean_products(products).first().EAN == "0012345678905"
    assert cleaning.clean_products(products, strip_leading_zeros=True).first().EAN == "12345678905"


def test_recommended_settings_scale_with_input():
    from salesmart.session import recommended_settings

    small, large = recommended_settings(10 * 1024**3), recommended_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_sql_text_is_standard_and_leaves_the_session_alone(spark):
    people = spark.createDataFrame([("a\\n", 1), ("b", 2)], "name string, \"n\" int".replace('"', "`"))
    spark.range(3).createOrReplaceTempView("people")
    try:
        found = sql_over_tables(spark, {"people": people, "others": people},
                                """SELECT "name", p."n" AS "The N" FROM people p WHERE name = 'a\\n' OR name = 'it''s'""")
        assert found.columns == ["name", "The N"] and [tuple(r) for r in found.collect()] == [("a\\n", 1)]
        assert spark.table("people").count() == 3 and not spark.catalog.tableExists("others")
        assert spark.sql("""SELECT "text" AS t""").first().t == "text"
        with pytest.raises(Exception):
            sql_over_tables(spark, {"people": people}, "SELECT nothing FROM people")
        assert spark.table("people").count() == 3
    finally:
        spark.catalog.dropTempView("people")
