"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a hash. A source's share of the budget is met by taking the documents
below a threshold in hash order. The threshold is found from histograms: words are summed
by source and hash bucket, the bucket in which the budget runs out is split again, and so
on until it holds one document. Only those sums leave the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import free_name, word_count
from salesmart.session import scratch_path

#: Hashes have 60 bits, looked at so many at a time.
HASH_BITS, LEVEL_BITS = 60, 12


def document_hash(id_column: Column, text: Column) -> Column:
    """The document's place in hash order; copies of a row share it."""
    return F.shiftrightunsigned(F.xxhash64(id_column, text), 64 - HASH_BITS)


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give sources, in code point order and null last, the weights in turn. ``sources`` has one row per source."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))


def share_budget(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """Add ``target``: the source's part of ``share`` times all words.

    Parts go by weight, but none exceeds ``most_repeats`` times its source; the excess goes
    to the others by weight until none is above. That leaves one level, words per unit of
    weight, for all uncapped sources: it follows from running sums over the sources in the
    order in which they reach their caps. ``sources`` has one row per source (source,
    source_size, weight), so that these windows are as short as the list of sources.
    """
    cap = F.col("source_size") * F.lit(float(most_repeats))
    everything = Window.partitionBy()
    reached = Window.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(everything) * F.lit(share)
    rows = sources.withColumn("_cap", cap).withColumn("_at", F.col("_cap") / F.col("weight")).withColumn(
        "_capped", F.sum("_cap").over(reached) + F.col("_at") * (
            F.sum("weight").over(everything) - F.sum("weight").over(reached)) <= budget * (1 + 1e-12))
    rest = budget - F.sum(F.when(F.col("_capped"), F.col("_cap")).otherwise(0.0)).over(everything)
    level = rest / F.sum(F.when(~F.col("_capped"), F.col("weight"))).over(everything)
    target = F.when(F.col("_capped"), F.col("_cap")).otherwise(F.least("_cap", F.col("weight") * level))
    return rows.withColumn("target", target).drop("_cap", "_at", "_capped")


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``full``, how often all its documents are taken, and ``below``: those with a smaller hash once more.

    ``sized`` has a row per document: source, size and hash; ``targets`` a row per source.
    """
    spark = sized.sparkSession
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("full", full.cast("int")).withColumn(
        "left", F.col("target") - F.col("full") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long"))
    kept = targets.columns
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        path = scratch_path(spark, "mix-level")
        boundary = state.select(F.col("source").alias("_source"), "prefix", "left")
        # Only the boundary bucket of the level before is split: its documents share the prefix.
        inside = sized.join(boundary, F.col("source").eqNullSafe(F.col("_source")) & (
            F.shiftright("hash", shift + LEVEL_BITS) == F.col("prefix")))
        sums = inside.groupBy("_source", "left", F.shiftright("hash", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("least"), F.max("hash").alias("most"))
        upto = Window.partitionBy("_source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # The first bucket that reaches the budget, or the last one.
        crossing = (sums.withColumn("before", F.sum("size").over(upto) - F.col("size"))
                    .where("before <= left").groupBy("_source")
                    .agg(F.max_by(F.struct("bucket", "before", "size", "least", "most"), "bucket").alias("at")))
        state = (state.join(crossing, F.col("source").eqNullSafe(F.col("_source")), "left")
                 .withColumn("one", F.coalesce(F.col("at.least") == F.col("at.most"), F.lit(True)))
                 .withColumn("left", F.col("left") - F.coalesce("at.before", F.lit(0)))
                 # The last document goes in if that brings the source nearer to its target.
                 .withColumn("below", F.when(F.col("left") * 2 >= F.col("at.size"), F.col("at.most") + 1)
                             .otherwise(F.col("at.least")))
                 .withColumn("prefix", F.coalesce("at.bucket", F.lit(-1).cast("long")))
                 .select(*kept, "full", "left", "prefix", "below", "one"))
        state.write.parquet(path)
        state = spark.read.parquet(path)
        if state.where("not one").isEmpty():
            break
        state = state.drop("below", "one")
    return state.select(*kept, "full", F.coalesce("below", F.lit(0)).alias("below"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most_repeats: int = 2,
                id_column: str = "doc_id", text: str = "text", source: str = "source",
                into: str = "mix") -> DataFrame:
    """Every row of ``docs`` with ``into`` added (replacing a column of that name): how the mix uses it.

    Its fields: size (words), source_size, target (words the source should give), and copies,
    the times the document is taken: 0 up to ``most_repeats``. Null texts have size 0 and a
    null source is a source. Rows equal in id and text are taken alike, so a source made
    mostly of such copies can miss its target by their size. Hashes fix the choice: reruns agree.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-sizes")
    place = document_hash(F.col(id_column), F.col(text))
    docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place.alias("hash")).write.parquet(path)
    sized = spark.read.parquet(path)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = share_budget(repeating_weights(sources, weights), share, most_repeats)
    key, rule = free_name(docs, "mix_source"), free_name(docs, "mix_rule")
    found = thresholds(sized, targets).select(
        F.col("source").alias(key), F.struct("source_size", "target", "full", "below").alias(rule))
    mixed = docs.drop(into).join(found, F.col(source).eqNullSafe(F.col(key)), "left")
    use = F.col(rule)
    copies = F.least(use["full"] + (place < use["below"]).cast("int"), F.lit(most_repeats))
    return mixed.withColumn(into, F.struct(
        word_count(F.col(text)).alias("size"), use["source_size"].alias("source_size"), use["target"].alias("target"),
        copies.alias("copies"))).drop(key, rule)
