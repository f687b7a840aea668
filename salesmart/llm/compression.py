"""Quality scores by compression: a text resembles the kind of text whose dictionary shrinks it more.

Two zstandard dictionaries are built, from texts labelled good and bad. Every text is
compressed with each, and the difference of the two sizes, as a share of the larger, is its
margin. Labelled texts that neither dictionary has seen turn margins into probabilities.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import scratch_path

#: Labelled texts of each kind that are learned from; more are thinned by a hash of their key to about this many.
MOST_TEXTS = 20_000
#: A dictionary is built from at most this many passages of so many bytes, drawn from all parts of the texts.
MOST_PASSAGES, PASSAGE = 8_000, 1024
DICTIONARY_BYTES, LEVEL = 1 << 17, 3
#: Texts are compressed in blocks of this many bytes, each afresh, or long ones would soon only resemble themselves.
BLOCK = 4096


@dataclass
class QualityModel:
    """Dictionaries of bad and good texts, and the line that turns margins into log odds of a good one."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0

    @cached_property
    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [_compressor(d) for d in (self.bad, self.good)]

    def margin(self, text: str) -> float:
        """How much smaller the good dictionary makes a text than the bad one does, from -1 to 1; 0 for an empty text."""
        data = text.encode()
        bad, good = (sum(len(c.compress(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for c in self.compressors)
        return (bad - good) / max(bad, good, 1)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def build_dictionary(passages: list[bytes]) -> bytes:
    """A dictionary of what recurs in the passages; with too few to tell, the passages themselves."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:
        return b"".join(passages)[-DICTIONARY_BYTES:]


def fit_line(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve through weighted labels, held back a little so that it always exists."""
    x = np.column_stack([margins, np.ones(len(margins))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + np.diag([1e-3, 1e-3]),
                               x.T @ (weights * (labels - p)) - 1e-3 * line)
        line += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-9:
            break
    return float(line[0]), float(line[1])


def _margins(docs: DataFrame, model: QualityModel, carry: list[str | Column], text: str) -> DataFrame:
    """The ``carry`` columns of every row with the margin of its whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    asked = docs.select(*carry, F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        margin = shared.value.margin
        for rows in batches:
            yield rows.drop(columns="_text").assign(_margin=[margin(t) for t in rows["_text"]])

    return asked.mapInPandas(measured, asked.drop("_text").schema.add("_margin", "double"))


def _passages(texts: DataFrame, share: float) -> DataFrame:
    """About this share of the passages of all texts, chosen by their hash."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for t in rows["text"]:
                data = t.encode()
                parts = [data[i:i + PASSAGE] for i in range(0, len(data), PASSAGE)]
                marked = [(h, p) for p in parts if (h := zlib.crc32(p)) < share * 2**32]
                if marked:
                    yield pd.DataFrame(marked, columns=["mark", "passage"])

    return texts.select("text").mapInPandas(cut, "mark long, passage binary")


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                  most_texts: int = MOST_TEXTS) -> QualityModel:
    """Learn from the rows of ``docs`` whose ``key`` has a label in ``labels``: 1 for good, 0 for bad.

    Other labels, null keys and empty texts teach nothing; a key labelled both ways counts as
    both. Each label keeps at most about ``most_texts`` keys. Half of the sample goes into the
    dictionaries and half finds the curve, where each label has its weight among all labels.
    If either label has no text for the dictionaries, they say nothing and every text gets the
    share of good labels, a half if there are no labels.
    """
    spark = docs.sparkSession
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("good")).distinct()
    counts = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    rates = [min(1.0, most_texts / counts.get(g, 1)) for g in (0, 1)]
    chance = F.shiftrightunsigned(F.xxhash64("_key"), 32)
    chosen = known.where(chance < F.when(F.col("good") == 1, rates[1] * 2**32).otherwise(rates[0] * 2**32))
    path = scratch_path(spark, "labelled")
    # Keys are few, whatever the size of the tables; texts stay where they are.
    docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).where("text <> ''").join(
        F.broadcast(chosen), "_key").withColumn("half", F.xxhash64("_key", F.lit(1)) % 2 == 0).write.parquet(path)
    sample = spark.read.parquet(path)
    sizes = {r["good"]: r["parts"] for r in sample.where("half").groupBy("good").agg(
        F.sum(F.ceil(F.octet_length("text") / PASSAGE)).alias("parts")).collect()}
    if len(sizes) < 2:
        odds = np.log((counts.get(1, 0) + 1e-9) / (counts.get(0, 0) + 1e-9))
        return QualityModel(b" ", b" ", intercept=float(np.clip(odds, -30, 30)))
    dictionaries = []
    for good in (0, 1):
        # More than are needed are drawn, so that repeated ones can go.
        drawn = _passages(sample.where(F.col("half") & (F.col("good") == good)), 3 * MOST_PASSAGES / sizes[good])
        kept = drawn.distinct().orderBy("mark", "passage").limit(MOST_PASSAGES).collect()
        dictionaries.append(build_dictionary([bytes(r["passage"]) for r in kept]))
    model = QualityModel(*dictionaries)
    steps = _margins(sample.where(~F.col("half")), model, ["good"], "text").groupBy(
        "good", F.round("_margin", 3).alias("margin")).count().toPandas()
    weights = steps["count"] / np.where(steps["good"] == 1, rates[1], rates[0])
    weights *= steps["count"].sum() / max(weights.sum(), 1)
    model.slope, model.intercept = fit_line(steps["margin"].to_numpy(), steps["good"].to_numpy(), weights.to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  carry: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row with ``score``: how likely its whole text is a good one, from 0 to 1.

    Null and empty texts have margin 0, as have texts that both dictionaries shrink alike.
    """
    odds = F.col("_margin") * model.slope + model.intercept
    measured = _margins(docs, model, [*carry], text)
    return measured.select(*measured.columns[:-1], (1 / (1 + F.exp(-odds))).alias("score"))
