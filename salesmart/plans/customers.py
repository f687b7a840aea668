"""Customer analytics: lifetime value, repeat buying, cohorts, ages and shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.graph import linked_components
from salesmart.operators.ordered import rows_below
from salesmart.operators.ranking import top_k_per_group
from salesmart.plans import rules
from salesmart.plans.measures import agreed_values, line_totals, sales_or_zero, share, with_dates, with_prices
from salesmart.plans.star import Star
from salesmart.session import checkpoint_root


def _user_country(users: DataFrame) -> DataFrame:
    """One row per user key: its country code when all its rows agree, else null."""
    return agreed_values(users, "user_uuid", ["country_code"])


def user_lifetime_value(star: Star) -> DataFrame:
    """Orders, sales and first and last purchase moments of every buying user."""
    fact = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["moment"], "left")
    per_product = fact.groupBy("user_uuid", "product_code").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("product_quantity").alias("_units"),
        F.min("moment").alias("_first"), F.max("moment").alias("_last"))
    joined = with_prices(per_product, star.products, spread=["user_uuid"])
    per_user = joined.groupBy("user_uuid").agg(
        F.sum("_rows").cast("long").alias("orders"),
        sales_or_zero(F.sum(F.col("_units") * F.col("_price"))).alias("total_sales"),
        F.min("_first").alias("first_sale"), F.max("_last").alias("last_sale"))
    return per_user.join(_user_country(star.users), "user_uuid", "left").select(
        "user_uuid", "country_code", "orders", "total_sales", "first_sale", "last_sale")


def repeat_customer_rate(star: Star) -> DataFrame:
    """Per year, the buyers and the share who bought more than once that year."""
    dated = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["year"], "inner")
    per_user = dated.groupBy("year", "user_uuid").agg(F.count(F.lit(1)).alias("_rows"))
    out = per_user.groupBy("year").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(F.col("_rows") >= 2, 1)).alias("repeat_buyers"))
    return out.select("year", "buyers", "repeat_buyers", share(F.col("repeat_buyers"), F.col("buyers"))
                      .alias("repeat_share"))


def _first_non_null(users: DataFrame, column: str) -> DataFrame:
    return users.where(F.col("user_uuid").isNotNull()).groupBy("user_uuid").agg(F.min(column).alias(column))


def first_purchase_after_join(star: Star) -> DataFrame:
    """Days from each user's join date to the date of their first purchase."""
    fact = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["moment"], "inner")
    first = fact.where(F.col("moment").isNotNull()).groupBy("user_uuid").agg(F.min("moment").alias("_first"))
    joined = _first_non_null(star.users, "join_date").where(F.col("join_date").isNotNull()).join(first, "user_uuid")
    purchase = F.to_date("_first")
    return joined.select("user_uuid", "join_date", purchase.alias("first_purchase_date"),
                         F.datediff(purchase, F.col("join_date")).cast("int").alias("days_to_first_purchase"))


# Age bands: (label, lower bound in whole years); the last band is open.
AGE_BANDS = (("under_25", None), ("25_34", 25), ("35_44", 35), ("45_54", 45), ("55_64", 55), ("65_plus", 65))


def age_in_years(birth, on):
    """Whole years from ``birth`` to ``on``; a 29 February birthday falls on 1 March in other years."""
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return F.year(on) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def age_band(age):
    expr = None
    for i, (label, _lower) in enumerate(AGE_BANDS):
        upper = AGE_BANDS[i + 1][1] if i + 1 < len(AGE_BANDS) else None
        cond = age < F.lit(upper) if upper is not None else age.isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def customer_age_band_sales(star: Star) -> DataFrame:
    """Orders and sales by the buyer's age at the moment of purchase."""
    fact = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["moment"], "inner")
    births = _first_non_null(star.users, "date_of_birth").where(F.col("date_of_birth").isNotNull())
    aged = fact.where(F.col("moment").isNotNull()).join(births, "user_uuid").withColumn(
        "age_band", age_band(age_in_years(F.col("date_of_birth"), F.to_date("moment"))))
    return line_totals(aged, ["age_band"], star.products, "left").select(
        "age_band", F.col("fact_rows").alias("orders"), F.col("sales").alias("total_sales"))


def user_join_cohorts(star: Star) -> DataFrame:
    """Per join-year cohort: users, buyers, their orders and what they spent."""
    cohorts = _first_non_null(star.users, "join_date").where(F.col("join_date").isNotNull()).select(
        "user_uuid", F.year("join_date").cast("int").alias("join_year"))
    per_user = line_totals(star.orders.where(F.col("user_uuid").isNotNull()), ["user_uuid"], star.products, "left", spread=["user_uuid"])
    joined = cohorts.join(per_user.select("user_uuid", "fact_rows", "sales"), "user_uuid", "left")
    return joined.groupBy("join_year").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("fact_rows").alias("buyers"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))


def users_without_orders(star: Star) -> DataFrame:
    """Registered users who never ordered, per country, for re-engagement."""
    users = _user_country(star.users)
    buyers = star.orders.where(F.col("user_uuid").isNotNull()).select("user_uuid").distinct() \
        .withColumn("_bought", F.lit(True))
    joined = users.join(buyers, "user_uuid", "left")
    out = joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("_bought").isNull(), 1)).alias("without_orders"))
    return out.select("country_code", "users", "without_orders",
                      share(F.col("without_orders"), F.col("users")).alias("inactive_share"))


def shared_card_user_groups(star: Star) -> DataFrame:
    """Users linked, directly or through others, by paying with the same card number.

    One row per user in a group of two or more, with the group's smallest user key as
    its id, its size and its number of distinct cards.
    """
    edges = star.orders.select("user_uuid", "card_number").where(
        F.col("user_uuid").isNotNull() & F.col("card_number").isNotNull())
    groups = linked_components(edges, "user_uuid", "card_number")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    cards = (edges.distinct().join(groups, "user_uuid")
             .groupBy("component").agg(F.count_distinct("card_number").alias("cards")))
    return (groups.join(sizes.where(F.col("group_size") >= 2), "component").join(cards, "component")
            .select("user_uuid", F.col("component").alias("group_id"), "group_size", "cards"))


def phone_number_quality(star: Star) -> DataFrame:
    """Per country, users and how many keep a usable phone number after UK validation."""
    out = star.users.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"), F.count("phone_number").alias("with_phone"))
    return out.select("country_code", "users", "with_phone",
                      share(F.col("with_phone"), F.col("users")).alias("phone_share"))


def new_vs_returning_sales_by_month(star: Star) -> DataFrame:
    """Per (year, month): buyers in their first month of buying against returning buyers, and their sales.

    A user's first month is the month of their earliest sale moment; rows without a user
    or a moment drop out.
    """
    timed = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates,
                       ["year", "month", "moment"], "inner").where(F.col("moment").isNotNull())
    first = timed.groupBy("user_uuid").agg(F.min("moment").alias("_first"))
    marked = timed.join(first, "user_uuid").withColumn(
        "is_new", (F.year("_first") == F.col("year")) & (F.month("_first") == F.col("month")))
    totals = line_totals(marked, ["year", "month", "is_new"], star.products, "left")
    buyers = (marked.select("year", "month", "is_new", "user_uuid").distinct()
              .groupBy("year", "month", "is_new").agg(F.count(F.lit(1)).alias("_buyers")))
    joined = totals.join(buyers, ["year", "month", "is_new"])
    return joined.groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("_buyers"))), F.lit(0)).cast("long").alias("new_buyers"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("_buyers"))), F.lit(0)).cast("long")
        .alias("returning_buyers"),
        sales_or_zero(F.sum(F.when(F.col("is_new"), F.col("sales")))).alias("new_sales"),
        sales_or_zero(F.sum(F.when(~F.col("is_new"), F.col("sales")))).alias("returning_sales"))


def cross_border_sales(star: Star) -> DataFrame:
    """Orders and sales per store country and buyer country (the user's agreed country, null if unknown)."""
    buyers = _user_country(star.users).withColumnRenamed("country_code", "buyer_country")
    fact = star.orders.join(buyers, "user_uuid", "left")
    per_store = line_totals(fact, ["store_code", "buyer_country"], star.products, "left")
    stores = star.stores.select("store_code", F.col("country_code").alias("store_country"))
    return per_store.join(stores, "store_code").groupBy("store_country", "buyer_country").agg(
        F.sum("fact_rows").cast("long").alias("orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("total_sales"))


def purchase_interval_by_country(star: Star) -> DataFrame:
    """Mean days between a user's consecutive purchases, pooled per buyer country.

    A user's consecutive gaps add up to their last moment minus their first, so the
    pooled mean needs only each user's first and last moments and number of purchases:
    no window over a user's rows, however many a user has. Users with fewer than two
    timed purchases have no gaps and are left out; country_code is the user's agreed
    country (null if unknown or mixed).
    """
    timed = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["moment"], "inner") \
        .where(F.col("moment").isNotNull())
    per_user = timed.groupBy("user_uuid").agg(
        F.min("moment").alias("_first"), F.max("moment").alias("_last"), F.count(F.lit(1)).alias("_n"))
    spans = per_user.where(F.col("_n") >= 2).select(
        "user_uuid", F.timestamp_diff("SECOND", F.col("_first"), F.col("_last")).alias("_span"),
        (F.col("_n") - 1).alias("_gaps"))
    joined = spans.join(_user_country(star.users), "user_uuid", "left")
    out = joined.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_span").alias("_span"), F.sum("_gaps").alias("_gaps"))
    return out.select("country_code", "users",
                      (F.col("_span").cast("double") / F.col("_gaps").cast("double") / F.lit(86400.0))
                      .alias("mean_days_between"))


def buyers_by_month(star: Star) -> DataFrame:
    """Exact distinct buyers and orders per (year, month), the exact twin of the estimate."""
    dated = with_dates(star.orders.where(F.col("user_uuid").isNotNull()), star.dates, ["year", "month"], "inner")
    per_user = dated.groupBy("year", "month", "user_uuid").agg(F.count(F.lit(1)).alias("_rows"))
    return per_user.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("_rows").cast("long").alias("orders"))


def _fifth(buyers: DataFrame, column: str) -> F.Column:
    """1 to 5: in which fifth a buyer's value lies, by the share of buyers with a smaller one.

    Only the four smallest values of the upper fifths are needed, so buyers aren't joined
    to their ranks.
    """
    ranked = rows_below(buyers, [], column)
    total = buyers.agg(F.count(F.lit(1))).scalar()
    starts = ranked.agg(*[F.min(F.when(F.col("below") * 5 >= total * k, F.col(column))).alias(f"s{k}")
                          for k in range(1, 5)]).select(F.struct("*")).scalar()
    score = F.lit(1)
    for k in range(1, 5):
        score = score + F.when(F.col(column) >= starts[f"s{k}"], 1).otherwise(0)
    return score.cast("int")


def customer_rfm_segments(star: Star) -> DataFrame:
    """Every buyer scored 1 to 5 by how recently, how often and for how much they bought.

    Buyers without a known sale moment are left out; equal values share a score.
    """
    values = user_lifetime_value(star).where(F.col("last_sale").isNotNull()).select(
        "user_uuid", "last_sale", "orders", "total_sales")
    checkpoint_root(values.sparkSession)
    buyers = values.checkpoint()
    return buyers.select("*", _fifth(buyers, "last_sale").alias("recency_score"),
                         _fifth(buyers, "orders").alias("frequency_score"),
                         _fifth(buyers, "total_sales").alias("monetary_score"))


def products_bought_together(star: Star, k: int = 5) -> DataFrame:
    """For every product, the ``k`` other products that most of its buyers also bought.

    Repeat purchases are removed first, so a user forms at most one pair per two products
    of the catalogue, however many orders they placed.
    """
    bought = star.orders.where(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull()).select(
        "user_uuid", "product_code").distinct()
    others = bought.withColumnRenamed("product_code", "other_product_code")
    pairs = (bought.join(others, "user_uuid").where(F.col("product_code") < F.col("other_product_code"))
             .groupBy("product_code", "other_product_code").agg(F.count(F.lit(1)).alias("shared_buyers")))
    swapped = pairs.select(F.col("other_product_code").alias("product_code"),
                           F.col("product_code").alias("other_product_code"), "shared_buyers")
    best = top_k_per_group(pairs.unionByName(swapped), ["product_code"],
                           [F.desc("shared_buyers"), F.asc("other_product_code")], k, "pair_rank",
                           split_by=["other_product_code"])
    buyers = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("_buyers"))
    other_buyers = buyers.select(F.col("product_code").alias("other_product_code"),
                                 F.col("_buyers").alias("_other_buyers"))
    everyone = bought.agg(F.count_distinct("user_uuid")).scalar()
    buyer_share = F.col("shared_buyers") / F.col("_buyers")
    return best.join(buyers, "product_code").join(other_buyers, "other_product_code").select(
        "product_code", "pair_rank", "other_product_code", "shared_buyers", buyer_share.alias("buyer_share"),
        (buyer_share / (F.col("_other_buyers") / everyone)).alias("lift"))
