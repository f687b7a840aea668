"""Merkle fixity audit of archive replicas: compare roots, and descend only where they differ.

Archives hold records at byte offsets. A record's hash is a leaf; a node above covers an
aligned range of offsets and hashes its children in offset order; the range grows by a
factor per level up to one root per archive. Replicas with equal roots are equal. Under
unequal roots only the children of unequal nodes are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path

#: Bits of offset that a node covers, level by level: 64 KiB, 1 MiB, 16 MiB, 256 MiB, 4 GiB, and all of it.
RANGE_BITS = (0, 16, 20, 24, 28, 32, 62)


def _joined(children: Column) -> Column:
    """One hash over child hashes in order of their place."""
    return F.sha2(F.array_join(F.transform(F.sort_array(children), lambda c: F.concat_ws(
        ":", c["place"], c["hash"])), ","), 256)


def merkle_tree(records: DataFrame, archive: str = "archive", offset: str = "offset", content: str = "content") -> DataFrame:
    """All nodes of every archive's tree: archive, level (0 for records), place (offset shifted by the level's bits), hash.

    Null content hashes as a record of its own kind. Records with the same offset are
    hashed together. A null archive is an archive; null offsets count as -1. A node has as
    many children as records fit into its range, so no task gathers a whole archive.
    """
    spark = records.sparkSession
    path = scratch_path(spark, "merkle")
    body = F.coalesce(F.sha2(F.col(content).cast("binary"), 256), F.lit("null"))
    leaves = records.select(F.col(archive).alias("archive"), F.coalesce(F.col(offset), F.lit(-1)).cast("long").alias("place"),
                            body.alias("hash"))
    leaves.groupBy("archive", "place").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("hash")), ","), 256).alias(
        "hash")).write.parquet(f"{path}/level=0")
    for level, (low, high) in enumerate(zip(RANGE_BITS, RANGE_BITS[1:]), start=1):
        below = spark.read.parquet(f"{path}/level={level - 1}")
        below.groupBy("archive", F.shiftright("place", high - low).alias("up")).agg(_joined(F.collect_list(
            F.struct("place", "hash"))).alias("hash")).withColumnRenamed("up", "place").write.parquet(f"{path}/level={level}")
    return spark.read.parquet(path).select("archive", "level", "place", "hash")


def compare_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records at which two trees differ: archive, offset, first_hash, second_hash and damage.

    Damage is ``changed``, ``missing`` (from the second replica) or ``added`` (to it). Each
    level's unequal nodes are saved before the next is read, and equal roots end the audit.
    """
    spark = first.sparkSession
    both = first.withColumn("replica", F.lit(1)).union(second.withColumn("replica", F.lit(2)))
    differing = None
    for level in range(len(RANGE_BITS) - 1, -1, -1):
        nodes = both.where(F.col("level") == level)
        if differing is not None:
            up = RANGE_BITS[level + 1] - RANGE_BITS[level]
            above = differing.select(F.col("archive").alias("_archive"), F.col("place").alias("_place"))
            nodes = nodes.join(above, F.col("archive").eqNullSafe(F.col("_archive")) & (
                F.shiftright("place", up) == F.col("_place")), "left_semi")
        hash_in = lambda replica: F.max(F.when(F.col("replica") == replica, F.col("hash")))
        differing = nodes.groupBy("archive", "place").agg(
            hash_in(1).alias("first_hash"), hash_in(2).alias("second_hash")).where(
            ~F.col("first_hash").eqNullSafe(F.col("second_hash")))
        path = scratch_path(spark, "unequal")
        differing.write.parquet(path)
        differing = spark.read.parquet(path)
        if differing.isEmpty():
            break
    damage = F.when(F.col("second_hash").isNull(), "missing").when(F.col("first_hash").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("place").alias("offset"), "first_hash", "second_hash", damage.alias("damage"))
