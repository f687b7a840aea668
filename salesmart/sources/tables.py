"""Reading stored tables with a declared schema."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.session import scratch_path


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with a declared schema, so no file is sampled to infer one.

    Filters and column selections later in the plan reach the scan.
    """
    return spark.read.schema(schema).parquet(path)


def keep_by_key(df: DataFrame, key: str) -> DataFrame:
    """Store a table in hash buckets of its key under the shared checkpoint folder.

    A join on the key then reads the stored rows where they lie and shuffles only its other
    side, which pays when the same table is joined again and again, as in a stream's micro-batches.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"by_key_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", scratch_path(spark, "by-key")).saveAsTable(name)
    kept = spark.table(name)
    # The name is only needed to find the buckets; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return kept
