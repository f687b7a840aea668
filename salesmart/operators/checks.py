"""Integrity checks that return their violations as DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more rows (reason ``repeated``), plus one row for null keys.

    Columns: key_value, reason, occurrences.
    """
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1)).select(
        "key_value",
        F.when(F.col("key_value").isNotNull(), F.lit("repeated")).alias("reason"),
        "occurrences",
    )


def foreign_key_violations(fact: DataFrame, column: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Non-null fact values with no dimension row, and how many fact rows hold each.

    The fact is counted per value before the anti join, so a hot value is one row there.
    Columns: key_value, fact_rows.
    """
    dim_key = dim_key or column
    values = (fact.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows")))
    keys = dim.select(F.col(dim_key).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
    return values.join(keys, "key_value", "left_anti")


def key_coverage(fact: DataFrame, column: str, dim: DataFrame, dim_key: str | None = None) -> DataFrame:
    """One row: null_rows, matched_rows and unmatched_rows of a fact column against a dimension key."""
    dim_key = dim_key or column
    values = fact.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_key).alias("_v"), F.lit(True).alias("_hit")).where(F.col("_v").isNotNull()).distinct()
    joined = values.join(keys, "_v", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & F.col("_hit").isNull(), F.col("_n"))),
                   F.lit(0)).cast("long").alias("unmatched_rows"),
    )


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def text_width_profile(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Longest value (in code points) of every text column, and rows over the declared limit.

    One aggregate pass over the table. Columns: column_name, max_length, declared_limit,
    over_limit.
    """
    columns = text_columns(df)
    aggs = []
    for c in columns:
        aggs.append(F.max(F.length(c)).alias(f"max_{c}"))
        limit = limits.get(c)
        over = (F.sum(F.when(F.length(c) > F.lit(limit), 1).otherwise(0)) if limit is not None
                else F.lit(0))
        aggs.append(over.cast("long").alias(f"over_{c}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"max_{c}").cast("int").alias("max_length"),
            F.lit(limits.get(c)).cast("int").alias("declared_limit"),
            F.col(f"over_{c}").alias("over_limit"),
        )
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fitted_width(max_length) -> int:
    """The width a fitted text column gets: its longest value, at least 1."""
    return max(int(max_length or 0), 1)


def width_violations(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Values longer than a column's width (given, or fitted elsewhere). Columns: column_name, value, length."""
    parts = [df.where(F.length(c) > F.lit(w)).select(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                                     F.length(c).alias("length"))
             for c, w in widths.items() if c in df.columns]
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, value string, length int")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def key_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column_name, key_value) for several key columns, from one pass over the table.

    Each row is unpivoted to one (column, value) pair per key column and counted;
    Spark combines the counts on each map task, so a hot value costs one row per task.
    Nulls are kept as their own key_value. Columns: column_name, key_value, rows.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c in columns]))
    return (df.select(pairs.alias("_p")).select("_p.*")
            .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("rows")))


def dimension_key_sets(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null (column_name, key_value) pairs of dimension keys, one dimension per column."""
    parts = [dim.select(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("key_value"))
             .where(F.col("key_value").isNotNull()) for column, dim in keys.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
