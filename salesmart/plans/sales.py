"""Sales analytics: time series, products, stores, channels and payment cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ordered import rows_below
from salesmart.operators.ranking import top_k, top_k_per_group
from salesmart.plans import rules
from salesmart.plans.customers import age_in_years
from salesmart.plans.measures import (
    channel,
    line_totals,
    sales_or_zero,
    share,
    web_stores,
    with_dates,
)
from salesmart.plans.reports import year_month_sales
from salesmart.plans.star import Star

# ---------------------------------------------------------------- time series


def sales_by_year_month(star: Star) -> DataFrame:
    """Sales, orders and units for every (year, month) present."""
    return year_month_sales(star).select(
        "year", "month", F.col("sales").alias("total_sales"),
        F.col("matched_rows").alias("orders"), F.col("matched_units").alias("units"))


def daily_sales(star: Star) -> DataFrame:
    """Sales and orders per calendar day; impossible dates and days without sales are absent."""
    dated = with_dates(star.orders, star.dates, ["sale_date"], "inner").where(F.col("sale_date").isNotNull())
    return line_totals(dated, ["sale_date"], star.products, "inner").select(
        "sale_date", F.col("sales").alias("total_sales"), F.col("matched_rows").alias("orders"))


def monthly_sales_growth(star: Star) -> DataFrame:
    """Each month's sales against the calendar month before, as a percentage change."""
    months = sales_by_year_month(star).select("year", "month", "total_sales")
    previous = months.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("total_sales").alias("previous_sales"))
    joined = months.join(previous, ["year", "month"], "left")
    growth = share(F.col("total_sales") - F.col("previous_sales"), F.col("previous_sales"), 100.0)
    return joined.select("year", "month", "total_sales", "previous_sales", growth.alias("growth_pct"))


def cumulative_sales_by_year(star: Star) -> DataFrame:
    """Year-to-date sales at each month, and the share of the year's total reached.

    The windows run over the monthly totals, at most twelve rows per year.
    """
    months = sales_by_year_month(star).select("year", "month", "total_sales")
    to_date = Window.partitionBy("year").orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = F.sum("total_sales").over(to_date).cast(rules.SALES_TYPE)
    year_total = F.sum("total_sales").over(Window.partitionBy("year"))
    return months.select("year", "month", ytd.alias("ytd_sales"), year_total.alias("_year")).select(
        "year", "month", "ytd_sales", share(F.col("ytd_sales"), F.col("_year"), 100.0).alias("share_of_year"))


def weekday_sales(star: Star) -> DataFrame:
    """Orders and sales per ISO day of week (1 Monday to 7 Sunday)."""
    dated = with_dates(star.orders, star.dates, ["sale_date"], "inner").where(F.col("sale_date").isNotNull())
    dated = dated.withColumn("weekday", (F.weekday("sale_date") + 1).cast("int"))
    return line_totals(dated, ["weekday"], star.products, "inner").select(
        "weekday", F.col("matched_rows").alias("orders"), F.col("sales").alias("total_sales"))


def hourly_sales_profile(star: Star) -> DataFrame:
    """Orders and sales by hour of the day, all days pooled, with the average sale."""
    dated = with_dates(star.orders, star.dates, ["timestamp"], "inner").withColumn(
        "hour", F.substring("timestamp", 1, 2).try_cast("int"))
    totals = line_totals(dated, ["hour"], star.products, "left")
    return totals.select("hour", F.col("fact_rows").alias("orders"), F.col("sales").alias("total_sales"),
                         share(F.col("sales"), F.col("fact_rows")).alias("average_sale"))


def channel_mix_by_month(star: Star) -> DataFrame:
    """Web and offline sales per (year, month), with the web share."""
    dated = with_dates(star.orders, star.dates, ["year", "month"], "inner")
    per_store = line_totals(dated, ["year", "month", "store_code"], star.products, "inner")
    joined = per_store.join(web_stores(star.stores), "store_code", "left")
    web = F.coalesce(F.col("is_web"), F.lit(False))
    out = joined.groupBy("year", "month").agg(
        sales_or_zero(F.sum(F.when(web, F.col("sales")))).alias("web_sales"),
        sales_or_zero(F.sum(F.when(~web, F.col("sales")))).alias("offline_sales"))
    return out.select("year", "month", "web_sales", "offline_sales",
                      share(F.col("web_sales"), F.col("web_sales") + F.col("offline_sales")).alias("web_share"))


def yearly_sales_by_country(star: Star) -> DataFrame:
    """Sales per store country and year, with growth on the previous year."""
    dated = with_dates(star.orders, star.dates, ["year"], "inner")
    per_store = line_totals(dated, ["year", "store_code"], star.products, "left")
    by_country = (per_store.join(star.stores.select("store_code", "country_code"), "store_code", "inner")
                  .groupBy("country_code", "year")
                  .agg(F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales")))
    previous = by_country.select(F.col("country_code").alias("_cc"), (F.col("year") + 1).alias("_year"),
                                 F.col("total_sales").alias("previous_sales"))
    joined = by_country.join(
        previous,
        F.col("country_code").eqNullSafe(F.col("_cc")) & (F.col("year") == F.col("_year")),
        "left")
    growth = share(F.col("total_sales") - F.col("previous_sales"), F.col("previous_sales"), 100.0)
    return joined.select("country_code", "year", "total_sales", "previous_sales", growth.alias("growth_pct"))


def monthly_sales_forecast(star: Star) -> DataFrame:
    """Next month's sales per store type, from a straight-line trend over all months.

    For each store type its monthly totals since the first month of the data (months
    without sales count as 0) are fitted by least squares with the built-in
    regression aggregates; the forecast is the line's value one month after the last
    month of the data, never below 0. ``seasonal_naive`` is the same month one year
    earlier, for comparison.
    """
    dated = with_dates(star.orders, star.dates, ["year", "month"], "inner").withColumn(
        "_m", F.col("year") * 12 + F.col("month") - 1)
    per_store = line_totals(dated, ["_m", "store_code"], star.products, "inner")
    by_type = (per_store.join(star.stores.select("store_code", "store_type"), "store_code", "inner")
               .groupBy("store_type", "_m").agg(F.sum("sales").alias("_sales")))
    first, last = by_type.agg(F.min("_m")).scalar(), by_type.agg(F.max("_m")).scalar()
    types = by_type.select("store_type").distinct()
    span = F.sequence(first, last)
    grid = types.select("store_type", F.explode(span).alias("_m"))
    known = by_type.select(F.col("store_type").alias("_type"), F.col("_m").alias("_month"), "_sales")
    history = (grid.join(known, F.col("store_type").eqNullSafe(F.col("_type")) & (F.col("_m") == F.col("_month")),
                         "left")
               .withColumn("_sales", F.coalesce(F.col("_sales").cast("double"), F.lit(0.0))))
    fit = history.groupBy("store_type").agg(
        F.regr_slope("_sales", "_m").alias("_slope"),
        F.regr_intercept("_sales", "_m").alias("_intercept"),
        F.count(F.lit(1)).alias("history_months"),
        F.max(F.when(F.col("_m") == last - F.lit(11), F.col("_sales"))).alias("seasonal_naive"))
    target = last + F.lit(1)
    trend = F.col("_intercept") + F.col("_slope") * target
    return fit.select(
        "store_type",
        F.floor(target / 12).cast("int").alias("year"),
        (F.pmod(target, F.lit(12)) + 1).cast("int").alias("month"),
        F.greatest(F.coalesce(trend, F.lit(0.0)), F.lit(0.0)).alias("forecast_sales"),
        "seasonal_naive",
        "history_months",
    )

# ---------------------------------------------------------------- products


def _product_totals(star: Star) -> DataFrame:
    """Per product code: matched rows, units and sales (fact rows matching a product)."""
    return line_totals(star.orders, ["product_code"], star.products, "inner")


def top_products_by_revenue(star: Star, limit: int = 20) -> DataFrame:
    """The products with the largest sales, with name, category and units."""
    totals = _product_totals(star)
    names = star.products.groupBy("product_code").agg(
        F.min("product_name").alias("product_name"), F.min("category").alias("category"))
    ranked = top_k(totals, limit, [F.desc_nulls_last("sales"), F.asc("product_code")])
    return ranked.join(names, "product_code", "left").select(
        "product_code", "product_name", "category", F.col("sales").alias("total_sales"),
        F.col("matched_units").alias("units")).orderBy(F.desc_nulls_last("total_sales"), "product_code")


def product_rank_within_category(star: Star, limit: int = 3) -> DataFrame:
    """The best-selling products of every category, ranked 1..limit."""
    per_product = star.orders.groupBy("product_code").agg(F.sum("product_quantity").alias("_units"))
    joined = per_product.join(star.products.select("product_code", "category", "product_price"), "product_code")
    totals = joined.groupBy("category", "product_code").agg(
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"))
    ranked = top_k_per_group(totals, ["category"], [F.desc_nulls_last("total_sales"), F.asc("product_code")],
                             limit, "sales_rank", split_by=["product_code"])
    return ranked.select("category", F.col("sales_rank").cast("int"), "product_code", "total_sales")


def sales_by_category(star: Star) -> DataFrame:
    """Sales, units and distinct products sold per (year, category)."""
    dated = with_dates(star.orders, star.dates, ["year"], "inner")
    per_product = dated.groupBy("year", "product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    joined = per_product.join(star.products.select("product_code", "category", "product_price"), "product_code")
    return joined.groupBy("year", "category").agg(
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"),
        F.sum("_units").cast("long").alias("units"),
        F.count_distinct("product_code").alias("products"))


def sales_by_weight_class(star: Star) -> DataFrame:
    """Orders, units, kilograms shipped and sales per weight class."""
    per_product = star.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    joined = per_product.join(
        star.products.select("product_code", "weight_class", "weight", "product_price"), "product_code")
    return joined.groupBy("weight_class").agg(
        F.sum("_rows").cast("long").alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum(F.col("_units") * F.col("weight")).cast("decimal(38,6)").alias("total_kg"),
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"))


def available_product_sales_share(star: Star) -> DataFrame:
    """Sales of products still available against removed ones, with each group's share."""
    per_product = star.orders.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    joined = per_product.join(
        star.products.select("product_code", "still_available", "product_price"), "product_code")
    groups = joined.groupBy("still_available").agg(
        F.count_distinct("product_code").alias("products"),
        F.sum("_rows").cast("long").alias("orders"),
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"))
    # At most three groups, so this window is one tiny partition.
    whole = F.sum("total_sales").over(Window.partitionBy())
    return groups.select("still_available", "products", "orders", "total_sales",
                         share(F.col("total_sales"), whole, 100.0).alias("sales_share"))


def products_by_weight_class(star: Star) -> DataFrame:
    """The product range per (category, weight class): count, available, mean price, heaviest."""
    return star.products.groupBy("category", "weight_class").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("still_available"), 1)).alias("available"),
        # Exact decimal sum first, so the mean does not depend on the order of addition.
        share(F.sum("product_price"), F.count("product_price")).alias("average_price"),
        F.max("weight").alias("max_weight"))


def order_quantity_histogram(star: Star) -> DataFrame:
    """Fact rows per quantity value (null included) and their share of all rows."""
    counts = star.orders.groupBy("product_quantity").agg(F.count(F.lit(1)).alias("rows"))
    whole = F.sum("rows").over(Window.partitionBy())
    return counts.select("product_quantity", "rows", share(F.col("rows"), whole).alias("share"))

# ---------------------------------------------------------------- stores and channels


def _store_totals(star: Star) -> DataFrame:
    """Per store code of the fact: all fact rows and units, and sales of product-matched rows."""
    return line_totals(star.orders, ["store_code"], star.products, "left")


def sales_by_store(star: Star) -> DataFrame:
    """Sales, orders and units for every store code in the fact, known to the stores or not."""
    totals = _store_totals(star).where(F.col("store_code").isNotNull())
    info = star.stores.where(F.col("store_code").isNotNull()).groupBy("store_code").agg(
        F.min(F.struct("store_type", "country_code")).alias("_s"))
    return totals.join(info, "store_code", "left").select(
        "store_code", F.col("_s.store_type").alias("store_type"), F.col("_s.country_code").alias("country_code"),
        F.col("sales").alias("total_sales"), F.col("fact_rows").alias("orders"),
        F.col("fact_units").alias("units"))


def store_rank_within_country(star: Star, limit: int = 5) -> DataFrame:
    """The best-selling stores of each country, ranked 1..limit."""
    joined = sales_by_store(star).where(F.col("country_code").isNotNull()).select(
        "country_code", "store_code", "total_sales")
    ranked = top_k_per_group(joined, ["country_code"], [F.desc_nulls_last("total_sales"), F.asc("store_code")],
                             limit, "sales_rank", split_by=["store_code"])
    return ranked.select("country_code", "store_code", "total_sales", F.col("sales_rank").cast("int"))


def sales_per_staff_member(star: Star) -> DataFrame:
    """Every store row with its sales and sales per member of staff."""
    totals = _store_totals(star).select("store_code", "sales")
    joined = star.stores.select("store_code", "store_type", "country_code", "staff_numbers").join(
        totals, "store_code", "left")
    total = sales_or_zero("sales")
    return joined.select("store_code", "store_type", "country_code", "staff_numbers", total.alias("total_sales"),
                         share(total, F.col("staff_numbers")).alias("sales_per_staff"))


def store_opening_cohort_sales(star: Star) -> DataFrame:
    """Stores and their orders and sales, grouped by the year they opened."""
    totals = _store_totals(star).select("store_code", "fact_rows", "sales")
    stores = star.stores.select("store_code", F.year("opening_date").cast("int").alias("opening_year"))
    joined = stores.join(totals, "store_code", "left")
    return joined.groupBy("opening_year").agg(
        F.count(F.lit(1)).alias("stores"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("orders"),
        sales_or_zero(F.sum("sales")).alias("total_sales"))


def store_grid_sales(star: Star) -> DataFrame:
    """Stores, orders and sales per one-degree cell of store location."""
    stores = star.stores.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
        "store_code", F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"))
    totals = _store_totals(star).select("store_code", "fact_rows", "sales")
    joined = stores.join(totals, "store_code", "left")
    return joined.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("stores"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("orders"),
        sales_or_zero(F.sum("sales")).alias("total_sales"))


def sales_by_country_and_channel(star: Star) -> DataFrame:
    """Orders, units and sales per store country and channel."""
    totals = _store_totals(star)
    joined = totals.join(star.stores.select("store_code", "store_type", "country_code"), "store_code", "inner")
    location = channel(F.col("store_type") == F.lit(rules.WEB_STORE_TYPE))
    return joined.groupBy("country_code", location.alias("location")).agg(
        F.sum("fact_rows").cast("long").alias("orders"),
        F.sum("fact_units").cast("long").alias("units"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))


def sales_by_time_period(star: Star) -> DataFrame:
    """Orders and sales per time-of-day band and channel."""
    dated = with_dates(star.orders, star.dates, ["time_period"], "inner")
    per_store = line_totals(dated, ["time_period", "store_code"], star.products, "inner")
    joined = per_store.join(web_stores(star.stores), "store_code", "left")
    return joined.groupBy("time_period", channel(F.col("is_web")).alias("location")).agg(
        F.sum("matched_rows").cast("long").alias("orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))


def inactive_stores(star: Star, idle_seconds: int = 365 * 86400) -> DataFrame:
    """Stores with no sale in the last year of the data, or none at all."""
    moments = with_dates(star.orders.select("date_uuid", "store_code"), star.dates, ["moment"], "inner")
    # One aggregate per store code (the null code included), reused for the overall latest moment.
    per_store = moments.groupBy("store_code").agg(F.max("moment").alias("last_sale"))
    latest = per_store.agg(F.max("last_sale")).scalar()
    last_sale = per_store.where(F.col("store_code").isNotNull() & F.col("last_sale").isNotNull())
    joined = star.stores.select("store_code", "store_type", "country_code").join(last_sale, "store_code", "left")
    idle = F.timestamp_diff("SECOND", F.col("last_sale"), latest)
    return joined.where(F.col("last_sale").isNull() | (idle > F.lit(idle_seconds))).select(
        "store_code", "store_type", "country_code", "last_sale",
        F.floor(idle / F.lit(86400)).cast("int").alias("idle_days"))

# ---------------------------------------------------------------- payment cards


def sales_by_card_provider(star: Star) -> DataFrame:
    """Orders, Luhn-valid orders and sales per card provider (a fact row pairs with every card row of its number)."""
    per_card = line_totals(star.orders, ["card_number"], star.products, "left", spread=["card_number"])
    joined = per_card.join(star.cards.select("card_number", "card_provider", "valid_card_number"), "card_number")
    return joined.groupBy("card_provider").agg(
        F.sum("fact_rows").cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(F.col("valid_card_number"), F.col("fact_rows"))), F.lit(0)).cast("long")
        .alias("valid_orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))


def invalid_card_sales_share(star: Star) -> DataFrame:
    """Per year, the orders and sales paid with card numbers failing the Luhn check."""
    dated = with_dates(star.orders, star.dates, ["year"], "inner")
    per = line_totals(dated, ["year", "valid_card_number"], star.products, "left")
    invalid = F.col("valid_card_number") == F.lit(False)
    out = per.groupBy("year").agg(
        F.sum("fact_rows").cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(invalid, F.col("fact_rows"))), F.lit(0)).cast("long").alias("invalid_orders"),
        F.sum(F.when(invalid, F.col("sales"))).cast(rules.SALES_TYPE).alias("invalid_sales"))
    return out.select("year", "orders", "invalid_orders", "invalid_sales",
                      share(F.col("invalid_orders"), F.col("orders")).alias("invalid_share"))


def card_validity_by_provider(star: Star) -> DataFrame:
    """Cards per provider passing the standard Luhn check, and the stricter legacy rule."""
    cards = star.cards
    legacy = F.col("valid_card_number") & ~F.col("card_number").endswith("0")
    return cards.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("valid_card_number"), 1)).alias("luhn_valid"),
        F.count(F.when(legacy, 1)).alias("reference_valid"))

# ---------------------------------------------------------------- estimates for very large volumes


def approx_distinct_buyers_by_month(star: Star, relative_error: float = 0.01) -> DataFrame:
    """Distinct buyers per (year, month), estimated with HyperLogLog++ sketches merged across tasks."""
    dated = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["year", "month"], "inner")
    return dated.groupBy("year", "month").agg(
        F.approx_count_distinct("user_uuid", relative_error).cast("double").alias("buyers_estimate"))


def approx_sale_value_quantiles(star: Star) -> DataFrame:
    """Median, 90th and 99th percentile line values per store type.

    Equal lines are counted before any join, so a store or product with very many rows
    joins as few. The values found are exact: the smallest that enough lines don't exceed.
    """
    lines = star.orders.groupBy("store_code", "product_code", "product_quantity").agg(F.count(F.lit(1)).alias("_n"))
    values = (lines.join(star.products.select("product_code", "product_price"), "product_code")
              .join(star.stores.select("store_code", "store_type"), "store_code")
              .select("store_type", (F.col("product_quantity") * F.col("product_price")).alias("_value"), "_n"))
    ranked = rows_below(values, ["store_type"], "_value", weight="_n")
    totals = ranked.groupBy(F.col("store_type").alias("_type")).agg(F.sum("rows").alias("_total"))
    placed = ranked.join(totals, F.col("store_type").eqNullSafe(F.col("_type")))
    reached = (F.col("below") + F.col("rows")) * 100
    return placed.groupBy("store_type").agg(*[
        F.min(F.when(reached >= F.col("_total") * percent, F.col("_value"))).cast("decimal(18,2)").alias(f"p{percent}")
        for percent in (50, 90, 99)])


def approx_top_products(star: Star, min_share: float = 0.01) -> DataFrame:
    """Products selling at least ``min_share`` of all units, with their units.

    Units per product are summed exactly: the aggregation combines per task before the
    shuffle, so its cost is one row per product and task however skewed the sales.
    """
    units = (star.orders.where(F.col("product_code").isNotNull() & F.col("product_quantity").isNotNull())
             .groupBy("product_code").agg(F.sum("product_quantity").alias("units_estimate")))
    total = units.agg(F.sum("units_estimate")).scalar()
    return units.where(F.col("units_estimate") >= total * F.lit(min_share)).select(
        "product_code", F.col("units_estimate").cast("long"))


# ---------------------------------------------------------------- baskets and card ageing


def basket_size_by_store_type(star: Star) -> DataFrame:
    """Orders (one date key per order), lines, units, sales and basket averages per store type."""
    per_store = line_totals(star.orders, ["store_code"], star.products, "left")
    stores = star.stores.select("store_code", "store_type")
    totals = per_store.join(stores, "store_code").groupBy("store_type").agg(
        F.sum("fact_rows").cast("long").alias("lines"),
        F.sum("fact_units").cast("long").alias("units"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))
    orders = (star.orders.where(F.col("date_uuid").isNotNull()).select("store_code", "date_uuid").distinct()
              .join(stores, "store_code").groupBy("store_type")
              .agg(F.count_distinct("date_uuid").alias("orders")))
    joined = totals.join(orders, totals.store_type.eqNullSafe(orders.store_type), "left").select(
        totals.store_type, F.coalesce(orders.orders, F.lit(0)).alias("orders"), "lines", "units", "total_sales")
    return joined.select("store_type", "orders", "lines", "units", "total_sales",
                         share(F.col("lines"), F.col("orders")).alias("lines_per_order"),
                         share(F.col("total_sales"), F.col("orders")).alias("average_basket"))


def card_expiry_profile(star: Star) -> DataFrame:
    """Cards per provider and expiry year (from ``MM/yy``), with how many pass the Luhn check."""
    expiry_year = F.when(F.col("expiry_date").rlike(r"^\d{2}/\d{2}$"),
                         F.lit(2000) + F.substring("expiry_date", 4, 2).cast("int"))
    return star.cards.groupBy("card_provider", expiry_year.alias("expiry_year")).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(F.col("valid_card_number"), 1)).alias("luhn_valid"))


# Listing-age bands in whole years since a product was added: (label, lower bound); open last band.
LISTING_AGE_BANDS = (("before_listing", None), ("under_1", 0), ("1_2", 1), ("2_5", 2), ("5_10", 5), ("10_plus", 10))


def product_listing_age_sales(star: Star) -> DataFrame:
    """Orders, units and sales by how long the product had been listed when it sold.

    Age is whole years from ``date_added`` to the sale date (a sale before the listing
    date falls in ``before_listing``); rows without a sale moment, a matching product or a
    listing date drop out.
    """
    timed = with_dates(star.orders, star.dates, ["moment"], "inner").where(F.col("moment").isNotNull())
    per_day = timed.groupBy("product_code", F.to_date("moment").alias("_day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    listed = star.products.where(F.col("date_added").isNotNull()).select("product_code", "date_added",
                                                                         "product_price")
    joined = per_day.join(listed, "product_code")
    years = age_in_years(F.col("date_added"), F.col("_day"))
    band = None
    for i, (label, _lower) in enumerate(LISTING_AGE_BANDS):
        upper = LISTING_AGE_BANDS[i + 1][1] if i + 1 < len(LISTING_AGE_BANDS) else None
        cond = years < F.lit(upper) if upper is not None else years.isNotNull()
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return joined.groupBy(band.alias("listing_age")).agg(
        F.sum("_rows").cast("long").alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"))


def category_sales_by_channel(star: Star) -> DataFrame:
    """Orders, units and sales per product category and channel (web portal or offline)."""
    per = star.orders.groupBy("store_code", "product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    priced = per.join(star.products.select("product_code", "category", "product_price"), "product_code")
    joined = priced.join(web_stores(star.stores), "store_code", "left")
    return joined.groupBy("category", channel(F.col("is_web")).alias("location")).agg(
        F.sum("_rows").cast("long").alias("orders"),
        F.sum("_units").cast("long").alias("units"),
        F.sum(F.col("_units") * F.col("product_price")).cast(rules.SALES_TYPE).alias("total_sales"))


def store_sales_concentration(star: Star) -> DataFrame:
    """Share of each country's sales taken by its top tenth of stores (rounded up)."""
    stores = star.stores.where(F.col("store_code").isNotNull()).select("country_code", "store_code").distinct()
    sold = line_totals(star.orders.where(F.col("store_code").isNotNull()), ["store_code"], star.products, "left")
    per_store = stores.join(sold.select("store_code", "sales"), "store_code", "left").select(
        "country_code", sales_or_zero().alias("_sales"))
    ranked = rows_below(per_store, ["country_code"], "_sales")
    totals = ranked.groupBy(F.col("country_code").alias("_country")).agg(
        F.sum("rows").alias("stores"), F.sum(F.col("_sales") * F.col("rows")).cast(rules.SALES_TYPE).alias("total_sales"))
    top_stores = F.ceil(F.col("stores") / 10)
    above = F.col("stores") - F.col("below") - F.col("rows")
    taken = F.greatest(F.lit(0), F.least(F.col("rows"), top_stores - above))
    placed = ranked.join(totals, F.col("country_code").eqNullSafe(F.col("_country")))
    out = placed.groupBy("country_code", "stores", "total_sales").agg(
        F.sum(F.col("_sales") * taken).cast(rules.SALES_TYPE).alias("top_sales"))
    return out.select("country_code", "stores", top_stores.cast("long").alias("top_stores"), "total_sales", "top_sales",
                      share(F.col("top_sales"), F.col("total_sales")).alias("top_share"))
