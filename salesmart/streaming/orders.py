"""Streaming loads and running totals over order files landing in a folder.

Every job reads new files only, with the declared raw schema, and keeps its progress in a
checkpoint folder, so a stopped job restarted on the same checkpoint resumes where it left
off. Fact rows go to a file sink, whose commit log makes each micro-batch's files visible
only once the batch has finished: a batch cut short by a stop is redone, not doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from salesmart.functions.time import sale_instant_utc, utc_date
from salesmart.plans import rules
from salesmart.plans.cleaning import clean_orders
from salesmart.plans.schemas import RAW_SCHEMAS
from salesmart.sources.tables import keep_by_key
from salesmart.sources.warehouse import Warehouse


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Settings for state that grows with the rows seen; all stores of an executor share one bounded piece of memory.
#: A micro-batch saves its own changes only, and new keys are not looked up a second time to count them.
LARGE_STATE = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
               "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
               "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk instead of executor memory.

    A session setting read when a query starts; a query restarted from a checkpoint must
    use the provider it started with.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def start_with_large_state(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state on local disk; the session's settings are as before afterwards.

    In memory, every micro-batch would copy all state of those before it. A query restarted
    from a checkpoint keeps the provider that it started with.
    """
    before = {key: spark.conf.get(key, None) for key in LARGE_STATE}
    try:
        for key, value in LARGE_STATE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_order_files(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Order files arriving in a folder, as a stream with the declared raw schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS["orders_table"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _start(df: DataFrame, sink: str, checkpoint: str, once: bool, partition_by: list[str] | None = None,
           large_state: bool = False):
    writer = (df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return start_with_large_state(df.sparkSession, writer) if large_state else writer.start()


def start_orders_ingest(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                        files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Clean each arriving order row as the batch load does and append it to the fact.

    Repeated source rows stay repeated. With ``once`` the query processes what has
    arrived and stops; otherwise it keeps polling the folder.
    """
    cleaned = clean_orders(read_order_files(spark, source, files_per_batch))
    return _start(cleaned, fact_path, checkpoint, once)


def start_dedup_orders_ingest(spark: SparkSession, source: str, fact_path: str, checkpoint: str,
                              files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Append each order row whose ``index`` has not been seen before, keeping ``index``.

    The seen index values live in the query's state store, in the checkpoint, so they
    survive restarts. The state grows with the number of distinct indexes, so it lives on
    local disk.
    """
    raw = read_order_files(spark, source, files_per_batch).dropDuplicates(["index"])
    return _start(clean_orders(raw, keep_index=True), fact_path, checkpoint, once, large_state=True)


def _priced(orders: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.select("product_code", "product_price")
    return orders.join(prices, "product_code").withColumn(
        "_sales", F.col("product_quantity") * F.col("product_price"))


def start_sales_by_month(spark: SparkSession, source: str, products: DataFrame, dates: DataFrame,
                         warehouse: Warehouse, table: str, checkpoint: str,
                         files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Keep monthly sales, orders and units up to date as order files arrive.

    Orders join the (static) product and date tables; dates are stored by key at the start, so
    that a micro-batch shuffles only its own orders. The running totals are the
    query's state, kept in the checkpoint across restarts. After every batch the full
    set of totals is published to ``table`` in the warehouse, replacing the previous one.
    """
    orders = clean_orders(read_order_files(spark, source, files_per_batch))
    months = keep_by_key(dates.select("date_uuid", "year", "month"), "date_uuid")
    totals = (_priced(orders, products).join(months, "date_uuid")
              .groupBy("year", "month")
              .agg(F.sum("_sales").cast(rules.SALES_TYPE).alias("total_sales"),
                   F.count(F.lit(1)).alias("orders"),
                   F.sum("product_quantity").cast("long").alias("units")))

    def publish(batch: DataFrame, _epoch: int) -> None:
        warehouse.publish({table: batch})

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_daily_sales_with_watermark(spark: SparkSession, source: str, products: DataFrame, dates: DataFrame,
                                     sink: str, checkpoint: str, delay: str = "30 days",
                                     files_per_batch: int | None = None, once: bool = True) -> StreamingQuery:
    """Daily sales from the order stream, each day written once event time has passed it by ``delay``.

    A row's event time is the sale moment of its date row. Rows arriving after their day
    has been closed (older than the watermark) are dropped, so the state stays bounded.
    Sale moments are worked out and stored by key at the start, not in every micro-batch.
    """
    orders = clean_orders(read_order_files(spark, source, files_per_batch))
    moments = keep_by_key(dates.select(
        "date_uuid",
        sale_instant_utc(F.col("year"), F.col("month"), F.col("day"), F.col("timestamp")).alias("moment")),
        "date_uuid")
    timed = _priced(orders, products).join(moments, "date_uuid").where(F.col("moment").isNotNull())
    daily = (timed.withWatermark("moment", delay)
             .groupBy(F.window("moment", "1 day").alias("day"))
             .agg(F.sum("_sales").cast(rules.SALES_TYPE).alias("total_sales"),
                  F.count(F.lit(1)).alias("orders"))
             .select(utc_date(F.col("day.start")).alias("sale_date"), "total_sales", "orders"))
    return _start(daily, sink, checkpoint, once)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``once`` to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


__all__ = [
    "read_order_files",
    "run_to_end",
    "start_daily_sales_with_watermark",
    "start_dedup_orders_ingest",
    "start_orders_ingest",
    "start_sales_by_month",
    "start_with_large_state",
    "use_rocksdb_state",
]
