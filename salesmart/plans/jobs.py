"""Runnable jobs: each takes a session and the folder holding the raw source tables.

The raw sources are ``legacy_users``, ``card_details``, ``store_details``,
``product_details``, ``orders_table`` and ``date_details``, one Parquet table each. Report
jobs clean them lazily inside the same plan, so their filters and column choices reach the
scans; load jobs also publish their tables to the warehouse (``Warehouse`` under
``warehouse_root``) and return the published rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import cleaning, customers, erasure, journeys, pseudonyms, quality, repair, reports, sales, spells, stored, wide
from salesmart.plans.publish import build_star_schema as publish_star
from salesmart.plans.publish import publish_table
from salesmart.plans.star import RawTables, Star, sql_over_tables
from salesmart.session import scratch_path, warehouse_root
from salesmart.functions import canonical_uuid
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.sources.files import read_csv_table, read_json_records
from salesmart.sources.rest import read_store_records
from salesmart.sources.warehouse import Warehouse


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return RawTables.read(spark, source_dir)


def _star(spark: SparkSession, source_dir: str) -> Star:
    return Star.from_raw(_raw(spark, source_dir))


def default_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, warehouse_root(spark))


# ---------------------------------------------------------------- loads


def ingest_users(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the legacy users table and publish ``dim_users``."""
    df = cleaning.clean_users(_raw(spark, source_dir).legacy_users)
    return publish_table(warehouse or default_warehouse(spark), "dim_users", df)


def ingest_cards(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the card rows extracted from the card PDF and publish ``dim_card_details``."""
    df = cleaning.clean_cards(_raw(spark, source_dir).card_details)
    return publish_table(warehouse or default_warehouse(spark), "dim_card_details", df)


def ingest_stores(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the landed store records and publish ``dim_store_details``."""
    df = cleaning.clean_stores(_raw(spark, source_dir).store_details)
    return publish_table(warehouse or default_warehouse(spark), "dim_store_details", df)


def ingest_stores_from_service(spark: SparkSession, url: str, headers: dict | None = None,
                               warehouse: Warehouse | None = None, landing: str | None = None,
                               transport: str = "http", partitions: int = 8,
                               requests_per_second: float = 8.0) -> DataFrame:
    """Fetch every store record from the store service, land them, clean them and publish ``dim_store_details``.

    The records are written once to ``landing`` (a new folder under the checkpoint folder
    by default) before cleaning, so a retried task or a second action never fetches again.
    """
    records = read_store_records(spark, url, headers, partitions, requests_per_second, transport)
    landing = landing or scratch_path(spark, "store-records")
    records.write.mode("errorifexists").parquet(landing)
    df = cleaning.clean_stores(spark.read.parquet(landing))
    return publish_table(warehouse or default_warehouse(spark), "dim_store_details", df)


def ingest_products(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the product rows and publish ``dim_products``."""
    df = cleaning.clean_products(_raw(spark, source_dir).product_details)
    return publish_table(warehouse or default_warehouse(spark), "dim_products", df)


def ingest_products_from_csv(spark: SparkSession, csv_path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Read the product CSV (header line, unnamed row-number first column), clean it and publish ``dim_products``."""
    raw = read_csv_table(spark, csv_path, RAW_SCHEMAS["product_details"])
    return publish_table(warehouse or default_warehouse(spark), "dim_products", cleaning.clean_products(raw))


def ingest_orders(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the orders fact and publish ``orders_table``."""
    df = cleaning.clean_orders(_raw(spark, source_dir).orders_table)
    return publish_table(warehouse or default_warehouse(spark), "orders_table", df)


def ingest_date_times(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Clean the date records and publish ``dim_date_times``."""
    df = cleaning.clean_date_times(_raw(spark, source_dir).date_details)
    return publish_table(warehouse or default_warehouse(spark), "dim_date_times", df)


def ingest_date_times_from_json(spark: SparkSession, json_path: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Read the date records (JSON) with the declared schema, clean them and publish ``dim_date_times``."""
    raw = read_json_records(spark, json_path, RAW_SCHEMAS["date_details"])
    return publish_table(warehouse or default_warehouse(spark), "dim_date_times", cleaning.clean_date_times(raw))


def build_star_schema(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Run all six loads, check keys and widths, and publish the star only when every check passes."""
    return publish_star(spark, _star(spark, source_dir), warehouse or default_warehouse(spark))


def quarantined_rows(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish every dropped raw row to the ``quarantine`` table and count them by table and reason."""
    wh = warehouse or default_warehouse(spark)
    published = publish_table(wh, "quarantine", quality.dropped_rows(_raw(spark, source_dir)))
    return quality.quarantine_counts(published)


# ---------------------------------------------------------------- standing reports


def stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stores_by_country(_star(spark, source_dir))


def top_localities(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_localities(_star(spark, source_dir))


def top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_sales_months(_star(spark, source_dir))


def sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_channel(_star(spark, source_dir))


def sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_share_by_store_type(_star(spark, source_dir))


def top_year_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_year_months(_star(spark, source_dir))


def best_month_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_month_per_year(_star(spark, source_dir))


def best_month_per_year_any_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.best_month_per_year_any_year(_star(spark, source_dir))


def staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.staff_by_country(_star(spark, source_dir))


def country_sales_by_store_type(spark: SparkSession, source_dir: str, country: str = "DE") -> DataFrame:
    return reports.country_sales_by_store_type(_star(spark, source_dir), country)


def avg_time_between_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_time_between_sales(_star(spark, source_dir))


# ---------------------------------------------------------------- sales analytics


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_year_month(_star(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.daily_sales(_star(spark, source_dir))


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_growth(_star(spark, source_dir))


def cumulative_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.cumulative_sales_by_year(_star(spark, source_dir))


def weekday_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.weekday_sales(_star(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.hourly_sales_profile(_star(spark, source_dir))


def channel_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.channel_mix_by_month(_star(spark, source_dir))


def yearly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.yearly_sales_by_country(_star(spark, source_dir))


def monthly_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.monthly_sales_forecast(_star(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_products_by_revenue(_star(spark, source_dir))


def product_rank_within_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_rank_within_category(_star(spark, source_dir))


def sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_category(_star(spark, source_dir))


def sales_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_weight_class(_star(spark, source_dir))


def available_product_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.available_product_sales_share(_star(spark, source_dir))


def products_by_weight_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.products_by_weight_class(_star(spark, source_dir))


def order_quantity_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.order_quantity_histogram(_star(spark, source_dir))


def sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_store(_star(spark, source_dir))


def store_rank_within_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.store_rank_within_country(_star(spark, source_dir))


def sales_per_staff_member(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_per_staff_member(_star(spark, source_dir))


def store_opening_cohort_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.store_opening_cohort_sales(_star(spark, source_dir))


def store_grid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.store_grid_sales(_star(spark, source_dir))


def sales_by_country_and_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_country_and_channel(_star(spark, source_dir))


def sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_time_period(_star(spark, source_dir))


def inactive_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.inactive_stores(_star(spark, source_dir))


def sales_by_card_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_by_card_provider(_star(spark, source_dir))


def invalid_card_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.invalid_card_sales_share(_star(spark, source_dir))


def card_validity_by_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.card_validity_by_provider(_star(spark, source_dir))


def basket_size_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.basket_size_by_store_type(_star(spark, source_dir))


def card_expiry_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.card_expiry_profile(_star(spark, source_dir))


def product_listing_age_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_listing_age_sales(_star(spark, source_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_distinct_buyers_by_month(_star(spark, source_dir))


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_sale_value_quantiles(_star(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_top_products(_star(spark, source_dir))


# ---------------------------------------------------------------- customers


def user_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.user_lifetime_value(_star(spark, source_dir))


def repeat_customer_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_customer_rate(_star(spark, source_dir))


def first_purchase_after_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.first_purchase_after_join(_star(spark, source_dir))


def customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_age_band_sales(_star(spark, source_dir))


def user_join_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.user_join_cohorts(_star(spark, source_dir))


def users_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.users_without_orders(_star(spark, source_dir))


def shared_card_user_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.shared_card_user_groups(_star(spark, source_dir))


def new_vs_returning_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_sales_by_month(_star(spark, source_dir))


def cross_border_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cross_border_sales(_star(spark, source_dir))


def purchase_interval_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.purchase_interval_by_country(_star(spark, source_dir))


def buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.buyers_by_month(_star(spark, source_dir))


def category_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.category_sales_by_channel(_star(spark, source_dir))


def phone_number_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.phone_number_quality(_star(spark, source_dir))


# ---------------------------------------------------------------- data quality


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.primary_key_violations(_star(spark, source_dir))


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.foreign_key_violations(_star(spark, source_dir))


def dimension_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dimension_coverage(_star(spark, source_dir))


def varchar_width_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.varchar_width_profile(_star(spark, source_dir))


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.exact_duplicate_rows(_raw(spark, source_dir))


def impossible_card_journeys(spark: SparkSession, source_dir: str, speed: float = journeys.SPEED) -> DataFrame:
    return journeys.impossible_card_journeys(_star(spark, source_dir), speed)


def store_trading_spells(spark: SparkSession, source_dir: str, gap: int = spells.GAP) -> DataFrame:
    return spells.store_trading_spells(_star(spark, source_dir), gap)


def number_of_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.number_of_stores(_raw(spark, source_dir))


def unparsed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unparsed_values(_raw(spark, source_dir))


def uuid_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.uuid_format_audit(_raw(spark, source_dir))


def sale_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sale_gaps(_star(spark, source_dir))


def late_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.late_order_audit(raw, Star.from_raw(raw))


def late_orders_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return quality.late_orders_by_store(raw, Star.from_raw(raw))


# ---------------------------------------------------------------- further published forms of the star

#: Which cards each country's buyers use.
CARDS_BY_COUNTRY = """
SELECT u.country_code, c.card_provider, COUNT(*) AS orders, SUM(o.product_quantity) AS units
FROM orders_table o
JOIN dim_users u ON o.user_uuid = u.user_uuid
JOIN dim_card_details c ON o.card_number = c.card_number
GROUP BY u.country_code, c.card_provider
"""


def sql_report(spark: SparkSession, source_dir: str, sql: str = CARDS_BY_COUNTRY) -> DataFrame:
    """Run an analyst's SQL over the six tables under their published names."""
    return sql_over_tables(spark, _star(spark, source_dir).as_published(), sql)


def build_sales_wide_table(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish ``sales_wide``: every order row with its buyer, card, store, product and date details."""
    df = wide.sales_wide_table(_star(spark, source_dir))
    return publish_table(warehouse or default_warehouse(spark), "sales_wide", df)


def build_sales_cube(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish ``sales_cube``: sales, orders and buyers by year, store country, store type and category, with all subtotals."""
    df = wide.sales_cube(wide.sales_wide_table(_star(spark, source_dir)))
    return publish_table(warehouse or default_warehouse(spark), "sales_cube", df)


def monthly_sales_from_stored_star(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Store orders and dates by their join key, then report monthly sales from them without shuffling either."""
    target, star = warehouse or default_warehouse(spark), _star(spark, source_dir)
    stored.store_star_by_date(star, target)
    return sales.sales_by_year_month(stored.stored_star(target, star))


def publish_repaired_star(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish a star without key violations, apart from the original, with the rows set aside."""
    target = warehouse or Warehouse(spark, f"{warehouse_root(spark)}/repaired")
    return repair.publish_repaired_star(_raw(spark, source_dir), target)


def publish_pseudonymised_star(spark: SparkSession, source_dir: str, secret: str | None = None,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the star without personal data, apart from the original; returns its fact.

    Without a secret, a random one is used for this run alone.
    """
    target = warehouse or Warehouse(spark, f"{warehouse_root(spark)}/pseudonymised")
    target.publish(pseudonyms.pseudonymised_star(spark, _star(spark, source_dir), secret or secrets.token_hex(32)))
    return target.table("orders_table")


def erase_inactive_customers(spark: SparkSession, source_dir: str, days: int = erasure.KEPT_DAYS,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the star, then publish it again without the personal data of customers who stopped buying long ago."""
    target = warehouse or Warehouse(spark, f"{warehouse_root(spark)}/erased")
    target.publish(_star(spark, source_dir).as_published())
    return erasure.erase_inactive_customers(target, days)


def conform_uuid_columns(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """UUID values changed or rejected; if none is rejected, the tables are published with canonical keys."""
    raw = _raw(spark, source_dir)
    path = scratch_path(spark, "uuid-corrections")
    quality.uuid_corrections(raw).write.parquet(path)
    found = spark.read.parquet(path)
    if found.where(F.col("canonical_value").isNull()).isEmpty():
        star = Star.from_raw(raw)
        (warehouse or default_warehouse(spark)).publish({
            "dim_users": star.users.withColumn("user_uuid", canonical_uuid(F.col("user_uuid"))),
            "orders_table": star.orders.withColumns({c: canonical_uuid(F.col(c)) for c in ("user_uuid", "date_uuid")}),
            "dim_date_times": star.dates.withColumn("date_uuid", canonical_uuid(F.col("date_uuid"))).distinct(),
            "dim_products": star.products.withColumn("uuid", canonical_uuid(F.col("uuid"))),
        })
    return found


def store_sales_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.store_sales_concentration(_star(spark, source_dir))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm_segments(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.products_bought_together(_star(spark, source_dir))
