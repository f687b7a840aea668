"""Operators over one global order of all rows, without putting all rows in one task.

A window with an ORDER BY but no PARTITION BY runs in a single partition. Instead the rows
are range-partitioned on the full sort key (so even a hot value of the first key is split
by the later keys), each range is processed with an ordinary partitioned window, and the
ranges are stitched together through a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import checkpoint_root


def _ranges(df: DataFrame, order: Sequence[str], ranges: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    # Fix each row's range once: later steps read the saved rows, so a recomputation
    # after a lost executor cannot move a row to another range.
    return ranged.checkpoint(eager=True)


def with_next_row(df: DataFrame, order: Sequence[str], carry: Sequence[str], prefix: str = "next_",
                  ranges: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each carried column: its value on the following row of the order.

    The last row overall gets nulls. ``order`` should make rows unique, as ties are
    broken arbitrarily.
    """
    ranged = _ranges(df, order, ranges)
    w = Window.partitionBy("_range").orderBy(*order)
    within = ranged.select(
        "*",
        F.lead(F.lit(True)).over(w).isNull().alias("_last_in_range"),
        *[F.lead(c).over(w).alias(f"{prefix}{c}") for c in carry],
    )
    extra = [c for c in carry if c not in order]
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(*order, *extra)).alias("_first"))
    # One row per non-empty range: bounded by the number of ranges, so one task is fine.
    following = firsts.select("_range", F.lead("_first").over(Window.orderBy("_range")).alias("_following"))
    out = within.join(following, "_range", "left")
    for c in carry:
        out = out.withColumn(
            f"{prefix}{c}",
            F.when(F.col("_last_in_range"), F.col(f"_following.{c}")).otherwise(F.col(f"{prefix}{c}")),
        )
    return out.drop("_range", "_last_in_range", "_following")


def with_prior_max(df: DataFrame, order: str, value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows earlier in the order (null for the first)."""
    ranged = _ranges(df, [order], ranges)
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_within", F.max(value).over(w))
    range_max = ranged.groupBy("_range").agg(F.max(value).alias("_range_max"))
    before = range_max.select(
        "_range",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    joined = within.join(before, "_range", "left")
    return joined.withColumn(out, F.greatest("_within", "_before")).drop("_range", "_within", "_before")


def rows_below(df: DataFrame, groups: Sequence[str], value: str, weight: str | None = None,
               ranges: int | None = None) -> DataFrame:
    """Per distinct value of each group: ``rows`` holding it and ``below``, the group's rows with a smaller value.

    ``weight`` names a column with the number of rows that a row stands for. Null groups
    form a group of their own; rows with a null value are left out. Values are counted
    before they are ordered, so neither a hot value nor a hot group fills one task.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(n.cast("long").alias("rows"))
    ranged = _ranges(counts, [*groups, value], ranges)
    earlier = (Window.unboundedPreceding, -1)
    within = ranged.withColumn(
        "_within", F.sum("rows").over(Window.partitionBy("_range", *groups).orderBy(value).rowsBetween(*earlier)))
    # One row per range and group in it: groups lie in order, so these are few.
    totals = ranged.groupBy("_range", *groups).agg(F.sum("rows").alias("_total"))
    before = totals.select(
        F.col("_range").alias("_r"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)],
        F.sum("_total").over(Window.partitionBy(*groups).orderBy("_range").rowsBetween(*earlier)).alias("_before"))
    same = F.col("_range") == F.col("_r")
    for i, group in enumerate(groups):
        same = same & F.col(group).eqNullSafe(F.col(f"_g{i}"))
    below = F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))
    return within.join(before, same, "left").select(*groups, value, "rows", below.cast("long").alias("below"))
