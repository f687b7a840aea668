"""Connected components by contracting links to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node (``component``) reachable from every ``node`` that has a link; ``links`` holds pairs.

    Alternates two steps until nothing changes: each node passes its smallest neighbour to
    its larger neighbours, then to its smaller ones. Every component ends as a star around
    its smallest node, after a number of rounds that grows with the logarithm of its size.
    Links shrink on the way, and a node with very many neighbours only has their minimum
    taken, so no task gathers them. Each round is written to the shared checkpoint folder.
    Null nodes and links from a node to itself are left out.
    """
    spark = links.sparkSession

    def saved(edges: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        edges.where("high <> low").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        mark = F.xxhash64("high", "low").cast("decimal(38,0)")
        return edges, tuple(edges.agg(F.count("*"), F.sum(mark)).first())

    edges, mark = saved(links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")))
    before = None
    while mark != before:
        before = mark
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        # Larger neighbours of each node now hang on the smallest node around it.
        large = both.join(least, F.col("high") == F.col("node")).where("low > high").select(
            F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        # So do its smaller ones, and the node itself.
        small = large.join(least, F.col("high") == F.col("node")).select(
            F.explode(F.array(F.struct(F.greatest("low", "least").alias("high"), "least"),
                              F.struct("high", "least"))).alias("edge")).select(
            F.col("edge.high").alias("high"), F.col("edge.least").alias("low"))
        edges, mark = saved(small)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def linked_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Group ``node`` values that share a ``via`` value, directly or through other nodes.

    ``edges`` holds (node, via) pairs. Each node of a ``via`` value is linked with the
    smallest one, so a value shared by very many nodes gives no more links than rows. The
    result has one row per node with ``component``, the smallest node of its group; a node
    that shares nothing is its own group.
    """
    path = scratch_path(edges.sparkSession, "shared")
    edges.select(F.col(node).alias("_n"), F.col(via).alias("_v")).where(
        F.col("_n").isNotNull() & F.col("_v").isNotNull()).distinct().write.parquet(path)
    pairs = edges.sparkSession.read.parquet(path)
    first = pairs.groupBy("_v").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last")).where(
        "_first < _last").drop("_last")
    found = connected_components(pairs.join(first, "_v"), "_n", "_first")
    return pairs.select("_n").distinct().join(found, F.col("_n") == F.col("node"), "left").select(
        F.col("_n").alias(node), F.coalesce("component", "_n").alias("component"))
