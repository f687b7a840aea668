"""Top-k rows, overall and within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in an order; Spark keeps a k-row heap per task, then merges them."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
    split_by: Sequence[str] = (),
    splits: int = 32,
) -> DataFrame:
    """The first k rows of every group, numbered 1..k without gaps.

    A group may hold a large share of the rows, so each group is first split into
    ``splits`` parts by a hash of ``split_by`` and each part keeps only its own top k.
    The group's true top k lies among those survivors, which a second ranking orders.
    """
    candidates = df
    if split_by:
        part = F.pmod(F.xxhash64(*[F.col(c) for c in split_by]), F.lit(splits))
        local = Window.partitionBy(*groups, "_part").orderBy(*order)
        candidates = (df.withColumn("_part", part)
                      .withColumn("_local_rank", F.row_number().over(local))
                      .where(F.col("_local_rank") <= k)
                      .drop("_part", "_local_rank"))
    ranked = candidates.withColumn(rank_column, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col(rank_column) <= k)
