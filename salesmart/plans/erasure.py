"""Erase the personal data of customers who stopped buying long ago, while their orders still count in reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.measures import with_dates
from salesmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

#: Without a purchase for so many days, a customer's data is no longer needed.
KEPT_DAYS = 3650
CHANGED = ("dim_users", "dim_card_details", "orders_table")


def expired_users(orders: DataFrame, dates: DataFrame, days: int = KEPT_DAYS) -> DataFrame:
    """Users whose last purchase lies more than ``days`` before the latest of all users; one column, user_uuid.

    Purchases without a known moment don't count, so a user who only has such isn't expired.
    """
    bought = with_dates(orders.where(F.col("user_uuid").isNotNull()), dates, ["moment"], "left")
    last = bought.groupBy("user_uuid").agg(F.max("moment").alias("last_sale"))
    newest = last.agg(F.max("last_sale")).scalar()
    return last.where(F.col("last_sale") < newest - F.make_dt_interval(days=F.lit(days))).select("user_uuid")


def without_users(tables: dict[str, DataFrame], expired: DataFrame) -> dict[str, DataFrame]:
    """The three tables that hold personal data, without that of expired users.

    Their user rows go, and so do cards that only they paid with. Their orders stay, with
    null in place of user and card.
    """
    orders = tables["orders_table"].join(expired.withColumn("_gone", F.lit(True)), "user_uuid", "left")
    used = orders.where(F.col("card_number").isNotNull()).groupBy("card_number").agg(F.min(F.coalesce("_gone", F.lit(False))).alias("_only"))
    cleared = [F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in ("user_uuid", "card_number") else F.col(c)
               for c in tables["orders_table"].columns]
    return {
        "dim_users": tables["dim_users"].join(expired, "user_uuid", "left_anti").select(*tables["dim_users"].columns),
        "dim_card_details": tables["dim_card_details"].join(used.where("_only"), "card_number", "left_anti")
        .select(*tables["dim_card_details"].columns),
        "orders_table": orders.select(*cleared),
    }


def erase_inactive_customers(warehouse: Warehouse, days: int = KEPT_DAYS) -> DataFrame:
    """Publish the warehouse's star anew without expired users' data, and remove the copies that still hold it.

    All three changed tables are published together or not at all. Earlier copies that this
    warehouse object wrote are deleted; those of other runs are logged for their owner to
    delete. Returns kept_rows, erased_rows and cleared_rows (orders that lost user and card) per table.
    """
    spark = warehouse.spark
    before = {name: warehouse.table(name) for name in (*CHANGED, "dim_date_times")}
    expired = expired_users(before["orders_table"], before["dim_date_times"], days).persist()
    try:
        cleared = before["orders_table"].join(expired, "user_uuid", "left_semi").count()
        had = {name: before[name].count() for name in CHANGED}
        warehouse.publish(without_users(before, expired))
    finally:
        expired.unpersist()
    left = warehouse.remove_earlier(CHANGED)
    if left:
        log.warning("copies written by other runs may still hold erased data: %s", left)
    kept = {name: warehouse.table(name).count() for name in CHANGED}
    return spark.createDataFrame(
        [(name, kept[name], had[name] - kept[name], cleared if name == "orders_table" else 0) for name in sorted(CHANGED)],
        "table_name string, kept_rows long, erased_rows long, cleared_rows long")
