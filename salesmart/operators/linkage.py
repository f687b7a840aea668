"""Record linkage: rows that describe the same thing, told by how rare the values are that they share.

A value held by f of n rows counts log2(n / f) bits when two rows agree on it. By chance, a pair
shares values of b bits in one case out of 2^b, so two rows are linked when their bits, less
those held against them, exceed what some pair of all n rows would share by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.graph import connected_components
from salesmart.session import scratch_path

#: Bits beyond log2(n) that a link needs; with each, half as many rows are linked by chance.
MARGIN = 7
#: Rows with fewer than 2^SLACK expected to share some values are compared.
SLACK = 2
#: Rows of a block that every row of it is compared with, so that a large block is never compared in full.
SPEAKERS = 16


@dataclass(frozen=True)
class Evidence:
    """A value that two rows may share. ``against`` bits speak for two things if it differs and isn't ``near``."""

    value: Column
    against: float = 1.0
    near: Callable[[Column, Column], Column] | None = None


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_bits(rows: DataFrame, n: int) -> DataFrame:
    """Rows (id, values) with the bits of each value; null values have none."""
    single = rows.select("id", F.posexplode("values").alias("field", "value")).where("value is not null")
    common = single.groupBy("field", "value").agg(F.log2(F.lit(float(n)) / F.count("*")).alias("bits"))
    found = single.join(common, ["field", "value"]).groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "bits"))).alias("_bits"))
    at = F.sequence(F.lit(0), F.size("values") - 1)
    return rows.join(found, "id").select("id", "values", F.transform(at, lambda i: F.col("_bits")[i]).alias("bits"))


def shared_blocks(rows: DataFrame, fields: int, least: float) -> DataFrame:
    """(id, block) for every smallest choice of a row's values that has at least ``least`` bits.

    Two rows that agree on so many bits agree on such a choice, so they meet in a block.
    """
    def bits_of(mask: Column, without: Column | None = None) -> Column:
        total = F.lit(0.0)
        for i in range(fields):
            own = F.getbit(mask, F.lit(i)) == 1
            total += F.when(own if without is None else own & (without != i), F.col("bits")[i]).otherwise(0.0)
        return total

    places = F.array(*[F.lit(i) for i in range(fields)])
    # A choice with a null value has null bits and drops out.
    enough = F.filter(F.sequence(F.lit(1), F.lit(2**fields - 1)), lambda mask: (bits_of(mask) >= least) & ~F.exists(
        places, lambda i: (F.getbit(mask, i) == 1) & (bits_of(mask, i) >= least)))
    key = lambda mask: F.xxhash64(mask, *[F.when(F.getbit(mask, F.lit(i)) == 1, F.col("values")[i]) for i in range(fields)])
    return rows.select("id", F.explode(F.transform(enough, key)).alias("block"))


def link_records(df: DataFrame, key: str, evidence: Sequence[Evidence]) -> DataFrame:
    """Every non-null ``key`` with ``component``, the smallest key of all rows linked with its row.

    ``key`` is unique and no evidence itself. Rows alike in all values are linked at once, as long
    as these have enough bits to tell one thing from others. Other rows are compared when the
    values they share are rare enough together, each with at most ``SPEAKERS`` rows of a block.
    """
    # Rows are compared under short numbers, as each stands in many blocks and pairs.
    rows = _saved(df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.monotonically_increasing_id().alias("id"), F.array(*[e.value.cast("string") for e in evidence]).alias("values")), "linkage-rows")
    # One row speaks for all that are alike, so that many copies cost no comparisons.
    alike = _saved(rows.groupBy("values").agg(F.min("id").alias("id")), "linkage-alike")
    n = alike.count()
    profiles = _saved(with_bits(alike, n), "linkage-profiles")
    size = math.log2(max(n, 2))
    blocks = _saved(shared_blocks(profiles, len(evidence), size - SLACK), "linkage-blocks")
    speakers = blocks.groupBy("block", F.pmod(F.xxhash64("id"), F.lit(SPEAKERS)).alias("_part")).agg(
        F.min("id").alias("a"))
    pairs = blocks.join(speakers, "block").where("a <> id").select(
        F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    one, other = (profiles.select(F.col("id").alias(k), F.struct("values", "bits").alias(f"_{k}")) for k in "ab")
    score = F.lit(0.0)
    for i, e in enumerate(evidence):
        a, b = F.col("_a.values")[i], F.col("_b.values")[i]
        differ = F.when(e.near(a, b), 0.0).otherwise(-e.against) if e.near else F.lit(-e.against)
        score += F.when(a == b, F.col("_a.bits")[i]).when(a != b, differ).otherwise(0.0)
    links = pairs.join(one, "a").join(other, "b").where(score >= size + MARGIN).select("a", "b")
    total = F.aggregate("bits", F.lit(0.0), lambda s, b: s + F.coalesce(b, F.lit(0.0)))
    told = profiles.where(total >= size).select("values", F.col("id").alias("_first"))
    first = rows.join(told, "values", "left").select("_key", F.coalesce("_first", "id").alias("_first"))
    found = connected_components(links).withColumnRenamed("node", "_first")
    groups = _saved(first.join(found, "_first", "left").select("_key", F.coalesce("component", "_first").alias("_group")),
                    "linkage-groups")
    smallest = groups.groupBy("_group").agg(F.min("_key").alias("component"))
    return groups.join(smallest, "_group").select(F.col("_key").alias(key), "component")
