"""One flat sales table: every order row with its buyer, card, store, product and date details; and its totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.measures import agreed_values, date_parts, sales_or_zero
from salesmart.plans.star import Star
from salesmart.session import scratch_path


def sales_wide_table(star: Star) -> DataFrame:
    """The fact with details of its dimensions; matching never adds or drops a row.

    A detail is null when its key is null or unknown, or when dimension rows that share
    the key disagree on it.
    """
    users = agreed_values(star.users, "user_uuid", ["country_code"]).withColumnRenamed("country_code", "buyer_country")
    cards = agreed_values(star.cards, "card_number", ["card_provider"])
    stores = agreed_values(star.stores, "store_code", ["store_type", "locality", "country_code"]) \
        .withColumnRenamed("country_code", "store_country")
    products = agreed_values(star.products, "product_code", ["product_name", "category", "product_price"])
    dates = agreed_values(date_parts(star.dates), "date_uuid", ["moment"]).withColumnRenamed("moment", "sale_time")
    # The longest details come last, so that few joins have to move them; card numbers go after the first.
    joined = (star.orders.drop("valid_card_number").join(cards, "card_number", "left").drop("card_number")
              .join(dates, "date_uuid", "left").join(users, "user_uuid", "left")
              .join(stores, "store_code", "left").join(products, "product_code", "left"))
    return joined.select(
        "date_uuid", "sale_time", "user_uuid", "buyer_country", "card_provider", "store_code", "store_type",
        "locality", "store_country", "product_code", "product_name", "category", "product_price", "product_quantity",
        (F.col("product_quantity") * F.col("product_price")).cast("decimal(18,2)").alias("sales"))


#: What the cube groups sales by.
ATTRIBUTES = ["year", "store_country", "store_type", "category"]


#: Rows of the flat table per task while buyers are counted; each becomes up to sixteen.
TASK_ROWS = 50_000


def sales_cube(sales: DataFrame) -> DataFrame:
    """Orders, units, sales and distinct buyers of the flat table for every choice of ``ATTRIBUTES``.

    ``grouped_by`` names the chosen ones; the others are null, as are unknown values. All rows
    of a buyer meet in one task, which sums them for each choice, so that only totals travel
    further. Tasks grow in number with the table, not in size.
    """
    spark, path = sales.sparkSession, scratch_path(sales.sparkSession, "cube-rows")
    sales.withColumn("year", F.year("sale_time")).select(*ATTRIBUTES, "user_uuid", "product_quantity", "sales").write.parquet(path)
    rows = spark.read.parquet(path)
    # Rows without a buyer are no one's, so they are dealt over many tasks.
    dealt = F.when(F.col("user_uuid").isNull(), F.xxhash64(*ATTRIBUTES)).otherwise(0)
    per_buyer = rows.withColumn("_deal", dealt).repartition(rows.count() // TASK_ROWS + 1, "user_uuid", "_deal").groupBy(
        *ATTRIBUTES, "user_uuid", "_deal").agg(
        F.count("*").alias("orders"), F.sum("product_quantity").alias("units"), F.sum("sales").alias("sales"))
    chosen = [F.getbit("_choice", F.lit(i)) == 1 for i in range(len(ATTRIBUTES))]
    choices = per_buyer.withColumn("_choice", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(ATTRIBUTES) - 1)))).withColumns(
        {a: F.when(c, F.col(a)) for a, c in zip(ATTRIBUTES, chosen)})
    totals = [F.sum(c).alias(c) for c in ("orders", "units", "sales")]
    found = choices.groupBy("_choice", *ATTRIBUTES, "user_uuid", "_deal").agg(*totals).groupBy("_choice", *ATTRIBUTES).agg(
        *totals, F.count("user_uuid").alias("buyers"))
    return found.select(
        F.concat_ws(",", *[F.when(c, a) for a, c in zip(ATTRIBUTES, chosen)]).alias("grouped_by"), *ATTRIBUTES, "orders",
        F.coalesce("units", F.lit(0)).alias("units"), sales_or_zero(F.col("sales")).alias("total_sales"), "buyers")
