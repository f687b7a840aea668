"""A star that passes every key check: repeated dimension keys merged, orders without a match set aside."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.checks import dimension_key_sets, key_values
from salesmart.operators.rows import union_by_name
from salesmart.plans import cleaning
from salesmart.plans.publish import FOREIGN_KEYS
from salesmart.plans.schemas import DIMENSION_KEYS
from salesmart.plans.star import RawTables
from salesmart.session import scratch_path
from salesmart.sources.warehouse import Warehouse

QUARANTINE = "set_aside_rows"


def _set_aside(df: DataFrame, table: str, reason: F.Column, copies: F.Column, columns: Sequence[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), reason.alias("reason"), copies.cast("long").alias("copies"),
                     F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"))


def one_row_per_key(df: DataFrame, table: str, key: str, order: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The row with the largest ``order`` of each non-null key, and all other rows.

    Equal rows are set aside as one row with their number, so a row repeated very many
    times stays small. ``order`` columns are left out of the kept rows.
    """
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    whole = F.struct(*order, *[c for c in columns if c not in order])
    best = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(whole).alias("_best"))
    kept = best.select(*[F.col(f"_best.{c}").alias(c) for c in columns if c not in order])
    spare = F.col("_copies") - F.when(whole.eqNullSafe(F.col("_best")), 1).otherwise(0)
    reason = F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key"))
    return kept, _set_aside(rows.join(best, key, "left").where(spare > 0), table, reason, spare, columns)


def orders_with_matches(orders: DataFrame, dimensions: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Orders whose non-null keys all exist, and the rest with the names of the keys that don't.

    Keys without a match are few, so they are found first and only they are joined to the orders.
    """
    spark, columns = orders.sparkSession, orders.columns
    keys = [key for key, _table in FOREIGN_KEYS]
    known = dimension_key_sets({key: dimensions[table] for key, table in FOREIGN_KEYS})
    path = scratch_path(spark, "unmatched-keys")
    (key_values(orders, keys).where(F.col("key_value").isNotNull())
     .join(known, ["column_name", "key_value"], "left_anti").select("column_name", "key_value").write.parquet(path))
    unmatched = spark.read.parquet(path)
    marked = orders
    for key in keys:
        gone = unmatched.where(F.col("column_name") == key).select(F.col("key_value").alias(key),
                                                                   F.col("column_name").alias(f"_no_{key}"))
        marked = marked.join(gone, key, "left")
    reason = F.concat_ws(",", *[F.col(f"_no_{key}") for key in keys])
    return (marked.where(reason == "").select(*columns),
            _set_aside(marked.where(reason != ""), "orders_table", F.concat(F.lit("unmatched:"), reason), F.lit(1),
                       columns))


def publish_repaired_star(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Publish the repaired star and the rows set aside, all tables or none; returns the rows of each table."""
    spark = warehouse.spark
    sources = {
        "dim_users": (cleaning.clean_users(raw.legacy_users, keep_index=True), ["index"]),
        "dim_card_details": (cleaning.clean_cards(raw.card_details), []),
        "dim_store_details": (cleaning.clean_stores(raw.store_details, keep_index=True), ["index"]),
        "dim_products": (cleaning.clean_products(raw.product_details, keep_index=True), ["_c0"]),
        "dim_date_times": (cleaning.clean_date_times(raw.date_details), []),
    }
    tables, aside = {}, []
    for name, (df, order) in sources.items():
        tables[name], rest = one_row_per_key(df, name, DIMENSION_KEYS[name], order)
        aside.append(rest)
    tables["orders_table"], rest = orders_with_matches(cleaning.clean_orders(raw.orders_table), tables)
    paths = warehouse.publish(tables | {QUARANTINE: union_by_name([*aside, rest])})
    published = union_by_name([
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("published_rows"))
        .select(F.lit(name).alias("table_name"), "published_rows") for name in tables])
    set_aside = spark.read.parquet(paths[QUARANTINE]).groupBy("table_name").agg(F.sum("copies").alias("_aside"))
    return published.join(set_aside, "table_name", "left").select(
        "table_name", "published_rows", F.coalesce("_aside", F.lit(0)).cast("long").alias("set_aside_rows"))
