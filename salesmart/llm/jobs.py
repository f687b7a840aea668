"""Runnable text jobs: each takes the session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    compression,
    divergence,
    language,
    licences,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secrets,
    tokens,
)

#: Relative weights of sources in code point order, in turn; the words a mix takes, as a share of all; most uses of a text.
MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2
#: Texts with more tokens than this are flagged.
TOKEN_LIMIT = 512
#: Texts with at least this score count as good.
GOOD_SCORE = 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")])


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, with one document kept of each."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets; the counts and the checksum cover the three basic kinds."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    basic = [r.kind for r in secrets.RULES[:3]]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(secrets.span_list(F.filter("secrets", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"),
                               MIX_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training windows, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than the limit."""
    counts = tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    learned = language.learn_filter(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, learned, carry=("doc_id", "held_out"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences found in every document, best first; an empty list and nulls where there are none."""
    found = licences.find_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    best = F.get("licences", F.lit(0))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "licences")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, out of all."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def _keyed_remainder(divisor: int) -> F.Column:
    """A remainder that parts documents by their id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is a good one; a fifth of the labels is held out from learning."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(_keyed_remainder(5) != 0)
    scored = compression.score_quality(docs, compression.learn_quality(docs, labels),
                                       carry=("doc_id", (_keyed_remainder(5) == 0).alias("held_out")))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.compare_sources(read_table(spark, folder, "documents"))
