"""Column-level table operators: drop, add, rename, recode and cast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.functions.text import recode, text_to_bool

# Type names accepted by ``cast_columns``, with the Spark type each becomes.
CAST_TARGETS = {
    "FLOAT": "float",
    "SMALLINT": "smallint",
    "BIGINT": "bigint",
    "DATE": "date",
    "TEXT": "string",
}


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove named columns; names that are absent are ignored."""
    return df.drop(*columns)


def add_column(df: DataFrame, name: str, value: Column, position: int | None = None) -> DataFrame:
    """Add (or replace) a column, optionally at a zero-based position."""
    others = [c for c in df.columns if c != name]
    if position is None:
        position = len(others)
    ordered = [F.col(c) for c in others]
    ordered.insert(position, value.alias(name))
    return df.select(*ordered)


def add_missing_column(df: DataFrame, name: str, type_name: str) -> DataFrame:
    """Add a typed null column unless the table already has one of that name."""
    if name in df.columns:
        return df
    return df.withColumn(name, F.lit(None).cast(type_name))


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column; a no-op when it is missing."""
    return df.withColumnRenamed(old, new)


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of one column from a mapping."""
    return df.withColumn(column, recode(F.col(column), mapping))


def column_text_to_bool(df: DataFrame, column: str, true_token: str) -> DataFrame:
    """Turn a text column into a flag; a no-op unless the column is text."""
    if not isinstance(df.schema[column].dataType, StringType):
        return df
    return df.withColumn(column, text_to_bool(F.col(column), true_token))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to FLOAT, SMALLINT, BIGINT, DATE or TEXT in one projection.

    The casts follow ANSI rules, so a value that does not fit stops the job.
    """
    unknown = sorted({t for t in types.values() if t.upper() not in CAST_TARGETS})
    if unknown:
        raise ValueError(f"unknown column types: {unknown}")
    return df.withColumns({c: F.col(c).cast(CAST_TARGETS[t.upper()]) for c, t in types.items()})
