"""Shared building blocks of the reports: sales, event time and channel.

**Sales** of a fact row is ``product_quantity x product_price``, the price coming from the
product table joined on ``product_code``. Reports aggregate the fact to one row per
(report keys, product) *before* the price join. That pre-aggregation runs on each map
task, so a product or store holding a large share of all rows reaches the join as a few
partial rows instead of one hot partition, and the join itself is against a table with one
row per product. Keys with very many values, such as users, leave a hot product with many
rows; those reports spread each product over several copies of its price. The result equals
joining first: a product listed twice contributes both prices and doubles the joined row
counts, exactly as the plain join would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import calendar_date, sale_moment
from salesmart.plans import rules

#: Copies of the price list that a spread join deals its rows over.
PRICE_COPIES = 16


def price_list(products: DataFrame) -> DataFrame:
    """One row per product code: the sum of its listed prices and its number of listings."""
    return (products.where(F.col("product_code").isNotNull())
            .groupBy("product_code")
            .agg(F.sum("product_price").alias("_price"), F.count(F.lit(1)).alias("_listings")))


def with_prices(rows: DataFrame, products: DataFrame, how: str = "left", spread: Sequence[str] = ()) -> DataFrame:
    """Rows joined to the price list on ``product_code``.

    Columns named in ``spread`` deal the rows of each product over ``PRICE_COPIES`` join
    keys, so that one product with very many rows is shared among tasks.
    """
    prices = price_list(products)
    if not spread:
        return rows.join(prices, "product_code", how)
    copies = prices.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(PRICE_COPIES - 1)).cast("array<bigint>")))
    dealt = rows.withColumn("_copy", F.pmod(F.xxhash64(*spread), F.lit(PRICE_COPIES).cast("long")))
    return dealt.join(copies, ["product_code", "_copy"], how).drop("_copy")


def line_totals(fact: DataFrame, keys: Sequence[str], products: DataFrame, how: str = "left",
                spread: Sequence[str] = ()) -> DataFrame:
    """Per group of ``keys``: fact and product-matched row counts, units and sales.

    ``how='inner'`` keeps only rows with a matching product (groups without any vanish);
    ``how='left'`` keeps every fact row. Columns: keys, fact_rows, fact_units,
    matched_rows, matched_units, sales (decimal, null when no matched row has a
    quantity) and products (distinct matched product codes). ``spread`` names keys with
    very many values, as in ``with_prices``.
    """
    per_product = fact.groupBy(*keys, "product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"))
    joined = with_prices(per_product, products, how, spread)
    matched = F.col("_listings").isNotNull()
    return joined.groupBy(*keys).agg(
        F.sum("_rows").alias("fact_rows"),
        F.sum("_units").alias("fact_units"),
        F.coalesce(F.sum(F.col("_rows") * F.col("_listings")), F.lit(0)).cast("long").alias("matched_rows"),
        F.sum(F.col("_units") * F.col("_listings")).cast("long").alias("matched_units"),
        F.sum(F.col("_units") * F.col("_price")).cast(rules.SALES_TYPE).alias("sales"),
        F.count_distinct(F.when(matched, F.col("product_code"))).alias("products"),
    )


def sales_or_zero(col: Column | str = "sales") -> Column:
    """Sales with 0.00 where there were none."""
    col = F.col(col) if isinstance(col, str) else col
    return F.coalesce(col, F.lit(0).cast(rules.SALES_TYPE)).cast(rules.SALES_TYPE)


def date_parts(dates: DataFrame) -> DataFrame:
    """Date rows with their moment and calendar date added."""
    return dates.select(
        "date_uuid", "year", "month", "day", "timestamp", "time_period",
        sale_moment(F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")).alias("moment"),
        calendar_date(F.col("year"), F.col("month"), F.col("day")).alias("sale_date"),
    )


def with_dates(fact: DataFrame, dates: DataFrame, columns: Sequence[str], how: str = "inner") -> DataFrame:
    """The fact joined to its date rows on ``date_uuid``, adding the chosen date columns."""
    return fact.join(date_parts(dates).select("date_uuid", *columns), "date_uuid", how)


def web_stores(stores: DataFrame) -> DataFrame:
    """One row per store code with ``is_web``: true when some store row of that code is the web portal."""
    return (stores.where(F.col("store_code").isNotNull())
            .groupBy("store_code")
            .agg(F.max(F.coalesce(F.col("store_type") == F.lit(rules.WEB_STORE_TYPE), F.lit(False))).alias("is_web")))


def channel(is_web: Column) -> Column:
    """``Web`` for the web portal, ``Offline`` for everything else, unknown stores included."""
    return F.when(F.coalesce(is_web, F.lit(False)), F.lit("Web")).otherwise(F.lit("Offline"))


def share(part: Column, whole: Column, scale: float = 1.0) -> Column:
    """``scale x part / whole`` as a double; null when the whole is null or 0."""
    whole_d = whole.cast("double")
    value = part.cast("double") * F.lit(scale) / whole_d if scale != 1.0 else part.cast("double") / whole_d
    return F.when(whole_d != 0, value)


def agreed_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null key: each column's value when all rows of the key agree on it, else null."""
    rows = F.count(F.lit(1))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[
        F.when((F.count(c) == rows) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in columns])
