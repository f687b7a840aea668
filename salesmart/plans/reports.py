"""The business's standing reports: stores, channels, best months, staffing and sale pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import seconds_between
from salesmart.operators.ranking import top_k
from salesmart.plans import rules
from salesmart.plans.measures import channel, date_parts, line_totals, share, with_dates
from salesmart.plans.star import Star


def stores_by_country(star: Star) -> DataFrame:
    """Number of stores (rows with a store code) per country, most first."""
    return (star.stores.groupBy("country_code")
            .agg(F.count("store_code").alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("country_code")))


def top_localities(star: Star, limit: int = 7) -> DataFrame:
    """The localities with the most stores; ties by locality, null last."""
    counts = star.stores.groupBy("locality").agg(F.count("store_code").alias("total_no_stores"))
    return top_k(counts, limit, [F.desc("total_no_stores"), F.asc_nulls_last("locality")])


def _sales_by_date_keys(star: Star, keys: list[str]) -> DataFrame:
    """Sales per date-row keys, over fact rows matching both a date row and a product."""
    dated = with_dates(star.orders, star.dates, keys, "inner")
    return line_totals(dated, keys, star.products, "inner")


def top_sales_months(star: Star, limit: int = 6) -> DataFrame:
    """The calendar months, all years pooled, with the largest sales."""
    months = _sales_by_date_keys(star, ["month"]).select(F.col("sales").alias("total_sales"), "month")
    return top_k(months, limit, [F.desc_nulls_first("total_sales"), F.asc("month")])


def sales_by_channel(star: Star) -> DataFrame:
    """Online (web portal) against offline orders: sales counted by date key, and units."""
    per_store = star.orders.groupBy("store_code").agg(
        F.count("date_uuid").alias("_sales"), F.sum("product_quantity").alias("_units"))
    joined = per_store.join(star.stores.select("store_code", "store_type"), "store_code", "inner")
    location = channel(F.col("store_type") == F.lit(rules.WEB_STORE_TYPE))
    return (joined.groupBy(location.alias("location"))
            .agg(F.sum("_sales").cast("long").alias("number_of_sales"),
                 F.sum("_units").cast("long").alias("product_quantity_count"))
            .select("number_of_sales", "product_quantity_count", "location")
            .orderBy(F.desc("location")))


def sales_share_by_store_type(star: Star) -> DataFrame:
    """Sales per store type and its percentage of all product-matched sales.

    The whole includes orders whose store is null or unknown, so shares can add up to
    less than 100.
    """
    per_store = line_totals(star.orders, ["store_code"], star.products, "inner")
    grand = per_store.agg(F.sum("sales")).scalar()
    by_type = (per_store.join(star.stores.select("store_code", "store_type"), "store_code", "inner")
               .groupBy("store_type").agg(F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales")))
    return (by_type.select("store_type", "total_sales",
                           share(F.col("total_sales"), grand, 100.0).alias("percentage_total"))
            .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("store_type")))


def year_month_sales(star: Star) -> DataFrame:
    """Sales per (year, month) over fact rows matching a date row and a product."""
    return _sales_by_date_keys(star, ["year", "month"])


def top_year_months(star: Star, limit: int = 10) -> DataFrame:
    """The year and month pairs with the largest sales; a year may appear several times."""
    groups = year_month_sales(star).select(F.col("sales").alias("total_sales"), "year", "month")
    return top_k(groups, limit, [F.desc_nulls_first("total_sales"), F.asc("year"), F.asc("month")])


def best_month_per_year(star: Star, limit: int = 10) -> DataFrame:
    """Each year's best month (ties kept), then the best of those.

    The window runs over the (year, month) totals, at most twelve rows per year.
    """
    groups = year_month_sales(star).select(F.col("sales").alias("total_sales"), "year", "month")
    year_best = F.max("total_sales").over(Window.partitionBy("year"))
    kept = groups.withColumn("_year_best", year_best).where(F.col("total_sales") == F.col("_year_best")).drop("_year_best")
    return top_k(kept, limit, [F.desc("total_sales"), F.asc("year"), F.asc("month")])


def best_month_per_year_any_year(star: Star, limit: int = 10) -> DataFrame:
    """Months whose total equals the best total of any year (not only their own), then the best."""
    groups = year_month_sales(star).select(F.col("sales").alias("total_sales"), "year", "month")
    maxima = groups.groupBy("year").agg(F.max("total_sales").alias("total_sales")).select("total_sales")
    kept = groups.join(maxima.where(F.col("total_sales").isNotNull()), "total_sales", "left_semi")
    return top_k(kept, limit, [F.desc("total_sales"), F.asc("year"), F.asc("month")])


def staff_by_country(star: Star) -> DataFrame:
    """Total staff per country."""
    return (star.stores.groupBy("country_code")
            .agg(F.sum("staff_numbers").cast("long").alias("total_staff_numbers"))
            .select("total_staff_numbers", "country_code")
            .orderBy(F.desc_nulls_last("total_staff_numbers"), F.asc_nulls_last("country_code")))


def country_sales_by_store_type(star: Star, country: str = "DE") -> DataFrame:
    """Sales per store type for the stores of one country, smallest first."""
    per_store = line_totals(star.orders, ["store_code"], star.products, "inner")
    stores = star.stores.where(F.col("country_code") == F.lit(country)).select("store_code", "store_type")
    return (per_store.join(stores, "store_code", "inner")
            .groupBy("store_type")
            .agg(F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))
            .select("total_sales", "store_type", F.lit(country).alias("country_code"))
            .orderBy(F.asc_nulls_first("total_sales"), F.asc_nulls_last("store_type")))


def avg_time_between_sales(star: Star, limit: int = 5) -> DataFrame:
    """Mean gap, in seconds, from each sale moment to the next, per year; the slowest years.

    The gaps of a year's rows add up to the first moment after the year's last row minus
    the year's first moment, so no row-level window is needed: one aggregate per year,
    then a window over the (few) years. A gap crossing New Year counts for the earlier
    year; the last year has one gap fewer than rows.
    """
    moments = date_parts(star.dates).where(F.col("moment").isNotNull())
    years = moments.groupBy("year").agg(
        F.min("moment").alias("_first"), F.max("moment").alias("_last"), F.count(F.lit(1)).alias("_rows"))
    following = F.lead("_first").over(Window.orderBy("year"))
    spans = years.select(
        "year", "_rows",
        F.when(following.isNotNull(), seconds_between(F.col("_first"), following))
        .otherwise(seconds_between(F.col("_first"), F.col("_last"))).alias("_span"),
        F.when(following.isNotNull(), F.col("_rows")).otherwise(F.col("_rows") - 1).alias("_gaps"),
    )
    means = spans.select("year", F.when(F.col("_gaps") > 0, F.col("_span").cast("double") / F.col("_gaps"))
                         .alias("actual_time_taken"))
    return top_k(means, limit, [F.desc_nulls_first("actual_time_taken"), F.asc("year")])
