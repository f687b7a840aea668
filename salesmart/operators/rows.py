"""Row filters, deduplication and stacking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_denylist(df: DataFrame, column: str, values: Sequence[str] | None = None,
                    pattern: str | None = None) -> DataFrame:
    """Drop rows whose value is listed or matches the pattern; rows with a null value are kept.

    A bare ``NOT IN`` would also drop the nulls, so they are kept explicitly.
    """
    if (values is None) == (pattern is None):
        raise ValueError("give exactly one of values or pattern")
    col = F.col(column)
    hit = col.isin(list(values)) if values is not None else col.rlike(pattern)
    return df.where(col.isNull() | ~hit)


def filter_allowlist(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows whose value is listed; rows with a null value are dropped."""
    return df.where(F.col(column).isin(list(values)))


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column (of ``subset``) is null."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def dedup_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of rows equal in every column (or in ``subset``); nulls equal nulls.

    Spark aggregates partially on each map task before shuffling, so a row repeated very
    many times costs one partial row per task, not one hot task.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and filling missing columns with null."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
