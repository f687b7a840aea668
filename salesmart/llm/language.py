"""Language identification with a language-bitmask filter over n-grams.

A Bloom filter per language holds its common n-grams. The filters are bit-sliced: one slot
of the table has a bit for every language, so that one look-up returns all languages an
n-gram belongs to. A text gets the language that holds most of its n-grams, after its count
is corrected for the filter's false positives.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes in an n-gram, slots in the table (a power of two) and slots per n-gram.
GRAM, SLOTS, HASHES = 4, 1 << 20, 2
#: An n-gram belongs to a language from this share of its n-grams on, so at most 1 / COMMON do.
COMMON = 2e-5
#: Labelled texts learned from in each language; languages with more are thinned by hash to about this many.
MOST_TEXTS = 20_000
#: Texts are worked on in groups of about this many characters.
CHUNK = 2_000_000
UNDETERMINED = "und"

MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
#: ASCII bytes other than letters count as spaces.
FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint8)


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram of the lower-cased texts, as numbers, and where each text's begin (one place more than texts)."""
    parts = [b" " + t.lower().encode() + b" " * GRAM for t in texts]
    ends = np.cumsum([0, *map(len, parts)])
    data = FOLD[np.frombuffer(b"".join(parts) + b" " * GRAM, dtype=np.uint8)].astype(np.uint64)
    grams = sum(data[i:i + ends[-1]] << np.uint64(8 * i) for i in range(GRAM))
    # Those starting with two spaces, also all that would span two texts, say nothing.
    useful = (data[:ends[-1]] != 32) | (data[1:ends[-1] + 1] != 32)
    kept = np.concatenate([[0], np.cumsum(useful)])
    return grams[useful], kept[ends]


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    return [(grams * m) >> shift for m in MULTIPLIERS[:HASHES]]


def chunks(texts: pd.Series) -> Iterator[list[str]]:
    part, size = [], 0
    for t in texts:
        part.append(t)
        size += len(t)
        if size > CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


@dataclass
class LanguageFilter:
    """languages by bit; table: rows of 64-bit masks, each with a mask per slot for 64 of the languages."""

    languages: list[str]
    table: np.ndarray

    @cached_property
    def false_rates(self) -> np.ndarray:
        """For each language, the chance that an n-gram it lacks seems to be there."""
        return np.array([np.mean((self.table[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** HASHES
                         for i in range(len(self.languages))])

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the corrected share of its n-grams that the language holds."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        grams, ends = text_grams(texts)
        slots = slots_of(grams)
        false = self.false_rates
        totals = np.maximum(np.diff(ends), 1)
        shares = np.empty((len(false), len(texts)))
        for i in range(len(false)):
            if i % 64 == 0:
                masks = np.bitwise_and.reduce([self.table[i // 64][s] for s in slots])
            held = np.concatenate([[0], np.cumsum((masks >> np.uint64(i % 64)) & np.uint64(1))])
            shares[i] = (np.diff(held[ends].astype(np.int64)) / totals - false[i]) / (1 - false[i])
        best = np.argmax(shares, axis=0)
        return [self.languages[i] for i in best], np.clip(shares.max(axis=0), 0, 1)


def _by_language(values: dict[str, float]) -> Column:
    """The value for each row's language."""
    return F.from_json(F.lit(json.dumps(values)), "map<string,double>")[F.col("language")]


def learn_filter(labelled: DataFrame, text: str = "text", language: str = "lang",
                 most_texts: int = MOST_TEXTS) -> LanguageFilter:
    """Learn the filter from the rows of ``labelled`` that have a text and a language.

    A language with more than ``most_texts`` texts is thinned, by a hash of the text, to about
    that many; rarer ones keep all of theirs. Tasks count n-grams and Spark adds them up; only
    those common in a language, a bounded number, reach the driver. Without any such row the
    filter has no language, and all texts get ``und``.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    texts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if max(texts.values(), default=0) > most_texts:
        rates = {name: 2**32 * min(1.0, most_texts / n) for name, n in texts.items()}
        rows = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 32) < _by_language(rates))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby("language"):
                for part in chunks(own["text"]):
                    grams, n = np.unique(text_grams(part)[0], return_counts=True)
                    yield pd.DataFrame({"language": name, "gram": grams.astype(np.int64), "n": n})

    counts = rows.mapInPandas(counted, "language string, gram long, n long").groupBy("language", "gram").agg(
        F.sum("n").alias("n")).persist()
    totals = {r["language"]: r["n"] for r in counts.groupBy("language").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    floors = {name: max(2.0, COMMON * n) if n > 1000 else 1.0 for name, n in totals.items()}
    common = counts.where(F.col("n") >= _by_language(floors)).select("language", "gram").toPandas()
    counts.unpersist()
    table = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
    held = dict(list(common.groupby("language")["gram"]))
    for i, name in enumerate(languages):
        for slots in slots_of(held[name].to_numpy().astype(np.uint64)) if name in held else []:
            table[i // 64][slots] |= np.uint64(1 << i % 64)
    return LanguageFilter(languages, table)


def identify_languages(docs: DataFrame, learned: LanguageFilter, text: str = "text",
                       carry: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row with lang_pred and score (0 to 1) of its whole text.

    Texts that are null or have no letter get ``und`` and score 0, as do all if no language was
    learned. Equal scores go to the language that sorts first.
    """
    model = docs.sparkSession.sparkContext.broadcast(learned)
    body = F.col(text)
    asked = docs.select(*carry, F.when(body.rlike(r"\p{L}"), body).alias("_text"))

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            names, scores = [], []
            for part in chunks(rows["_text"].fillna("")):
                found, share = model.value.predict(part)
                names += found
                scores += [*share]
            rows["lang_pred"] = np.where(rows["_text"].notna(), np.array(names, dtype=object), UNDETERMINED)
            rows["score"] = np.where(rows["_text"].notna(), scores, 0.0)
            yield rows.drop(columns="_text")

    schema = asked.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return asked.mapInPandas(predicted, schema)
