"""Spells of steady trade per store, and the breaks between them, from whole tables or from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import seconds_between
from salesmart.plans import rules
from salesmart.plans.cleaning import clean_orders
from salesmart.plans.measures import price_list, with_dates
from salesmart.plans.star import Star
from salesmart.sources.buckets import BUCKETS, BucketedTables
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.orders import read_order_files

#: Seconds without an order that end a spell.
GAP = 86_400


def busy_moments(orders: DataFrame, star: Star) -> DataFrame:
    """Orders and sales per store and moment; rows without a store or an existing moment are left out.

    A store's copies of a moment become one row before its moments come together.
    """
    dated = with_dates(orders.where("store_code is not null"), star.dates, ["moment"]).where("moment is not null")
    per_product = dated.groupBy("store_code", "moment", "product_code").agg(
        F.count("*").alias("_rows"), F.sum("product_quantity").alias("_units"))
    return per_product.join(price_list(star.products), "product_code", "left").groupBy("store_code", "moment").agg(
        F.sum("_rows").alias("orders"), F.sum(F.col("_units") * F.col("_price")).cast(rules.SALES_TYPE).alias("sales"))


def join_spells(pieces: DataFrame, gap: int = GAP) -> DataFrame:
    """Spells (store_code, spell_start, spell_end, orders, sales) from pieces of them in any order.

    Pieces are spells themselves, which may touch or overlap.
    """
    by_start = Window.partitionBy("store_code").orderBy("spell_start", "spell_end")
    before = F.max("spell_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (seconds_between(before, F.col("spell_start")) >= gap), 1).otherwise(0)
    numbered = pieces.withColumn("_starts", starts).withColumn("_spell", F.sum("_starts").over(by_start))
    return numbered.groupBy("store_code", "_spell").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("orders").alias("orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("sales")).drop("_spell")


def stretch_spells(moments: DataFrame, gap: int = GAP) -> DataFrame:
    """Spells within stretches of time, so that a store with very many orders is shared among tasks.

    Each stretch is as long as a few gaps; ``join_spells`` joins what crosses its end.
    """
    stretch = F.floor(F.unix_seconds(F.col("moment").cast("timestamp")) / (30 * max(gap, 1)))
    # Spark's sessions go on where the next moment lies exactly at their end.
    session = F.session_window("moment", f"{gap * 1_000_000 - 1} microseconds")
    return moments.groupBy("store_code", stretch.alias("_stretch"), session.alias("_spell")).agg(
        F.min("moment").alias("spell_start"), F.max("moment").alias("spell_end"), F.sum("orders").alias("orders"),
        F.sum("sales").cast(rules.SALES_TYPE).alias("sales")).drop("_stretch", "_spell")


def with_breaks(spells: DataFrame) -> DataFrame:
    """The spells as reported, with the seconds since the store's spell before."""
    before = F.lag("spell_end").over(Window.partitionBy("store_code").orderBy("spell_start"))
    return spells.select("store_code", "spell_start", "spell_end", "orders",
                         F.coalesce("sales", F.lit(0)).cast(rules.SALES_TYPE).alias("total_sales"),
                         seconds_between(before, F.col("spell_start")).alias("break_seconds"))


def store_trading_spells(star: Star, gap: int = GAP) -> DataFrame:
    """Each store's spells without ``gap`` seconds between two orders, with orders, sales and the break before."""
    return with_breaks(join_spells(stretch_spells(busy_moments(star.orders, star), gap), gap))


def start_trading_spells(spark: SparkSession, source: str, star: Star, warehouse: Warehouse, checkpoint: str,
                         table: str = "trading_spells", gap: int = GAP, buckets: int = BUCKETS,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep the spells published in ``table`` up to date as order files arrive, in any order.

    A micro-batch becomes pieces of spells, which join those of its stores; other stores' files
    stay as they are. ``with_breaks`` gives the report. A batch that was published before its run
    was cut short is not counted again.
    """
    store = BucketedTables(warehouse, "store_code", buckets)

    def apply(batch: DataFrame, number: int) -> None:
        done = f"{table}_batches/{number}"
        if done in warehouse.current_paths():
            return
        version = warehouse.new_version()
        path = warehouse.write_version(f"{table}_pieces", stretch_spells(busy_moments(clean_orders(batch), star), gap), version)
        pieces = spark.read.parquet(path)
        touched = store.touched(pieces)
        before = store.rows(table, touched)
        spells = join_spells(pieces if before is None else before.unionByName(pieces), gap)
        paths = store.write(table, spells, touched, version) if touched else {}
        warehouse.commit(paths | {done: path}, version)

    writer = read_order_files(spark, source, files_per_batch).writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()
