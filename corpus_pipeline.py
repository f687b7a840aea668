"""Prepare a corpus for training: clean, deduplicate, redact, mix and pack documents, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last keep the documents' columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import jobs, mixing, near_duplicates, packing, quality, secrets
from salesmart.llm.columns import free_name
from salesmart.session import scratch_path


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The documents' own columns with a new text, and n_chars in step with it."""
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(*columns)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and the documents that the quality rules reject."""
    name = free_name(docs, "verdict")
    judged = quality.judge_documents(docs, into=name)
    return _with_text(judged.where(F.col(name)["kept"]), F.col(name)["cleaned"], docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows equal in id and text.

    Rows are told apart by id and text together, so texts that share an id are judged by themselves.
    """
    name, group = free_name(docs, "row"), "component_id"
    rows = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicate_groups(rows, name).groupBy(name, group).agg(F.count(F.lit(1)).alias("copies"))
    kept = rows.join(groups.where((F.col(name) != F.col(group)) | (F.col("copies") > 1)).select(name).hint("shuffle_hash"), name, "left_anti")
    repeated = groups.where((F.col(name) == F.col(group)) & (F.col("copies") > 1)).select(name)
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, name, "left_semi").dropDuplicates([name, "doc_id", "text"]))
    return kept.select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret with a mark; all documents stay."""
    name = free_name(docs, "secrets")
    found = secrets.find_secrets(docs, into=name)
    return _with_text(found, secrets.redact(F.col("text"), F.col(name)), docs.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    name = free_name(docs, "use")
    mixed = mixing.mix_sources(docs, jobs.MIX_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_REPEATS, into=name)
    return mixed.withColumn(name, F.explode(F.array_repeat(F.lit(1), F.col(name)["copies"]))).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in training windows."""
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", clean_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_documents),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder; each result is saved under the shared checkpoint folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
