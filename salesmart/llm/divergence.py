"""How far the sources of each language differ in the terms that they use.

A first pass over the texts finds the terms common enough in each language. They get slots by
minimal perfect hashing, in tables of bounded size that all tasks share. A second pass counts
every source's terms in dense arrays by slot.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.perfect_hash import PerfectHash
from salesmart.operators.ranking import top_k_per_group
from salesmart.session import scratch_path

#: Terms are runs of ASCII letters and of all characters outside ASCII; only A to Z are lower-cased.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A task hands on its terms when it holds this many, and its counts when its arrays have so many cells.
HELD, CELLS = 500_000, 1 << 24
#: Terms in a table, about, and tables sent to the tasks at once: some 140 MB, however many terms there are.
TABLE_TERMS, SENT = 1 << 18, 32
#: Bits of a slot number that tell the place in its table.
PLACE = 32
#: Terms compared at once by a task: so many, or fewer where a language has many sources.
BLOCK, BLOCK_CELLS = 4096, 1 << 22
#: Shares are whole numbers of this size.
WHOLE_STEPS, STEP = 3, 1000


def text_terms(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


def term_keys(language: str, terms: list[bytes]) -> np.ndarray:
    start = language.encode() + b"\0"
    return np.frombuffer(b"".join(xxhash.xxh3_128_digest(start + t) for t in terms), np.uint64).reshape(-1, 2)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * counts / totals), by long division: exact where the product would not fit in 64 bits."""
    whole, rest = np.zeros_like(counts), counts
    for _ in range(WHOLE_STEPS):
        rest = rest * STEP
        whole, rest = whole * STEP + rest // totals, rest % totals
    return whole + 1


class TermTables:
    """Perfect hashes of the terms of each language; a language's terms are dealt over its tables by key."""

    def __init__(self, terms: dict[str, int]):
        self.parts = {name: -(-n // TABLE_TERMS) for name, n in sorted(terms.items())}
        self.first = dict(zip(self.parts, np.cumsum([0, *self.parts.values()]).tolist()))
        self.tables: dict[int, PerfectHash] = {}

    def table_of(self, language: str, keys: np.ndarray) -> np.ndarray:
        parts = self.parts.get(language, 0)
        return (keys[:, 1] % np.uint64(parts)).astype(np.int64) + self.first[language] if parts else np.full(len(keys), -1)

    def find(self, language: str, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each table at hand: its number, which keys it holds, and their slots there."""
        tables = self.table_of(language, keys)
        for number in np.unique(tables):
            if number in self.tables:
                at = np.flatnonzero(tables == number)
                slots = self.tables[number].find(keys[at])
                yield int(number), at[slots >= 0], slots[slots >= 0]


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def common_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang`` and ``term`` for terms in at least so many documents of the language."""
    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter[bytes]] = defaultdict(Counter)
        for rows in batches:
            for language, text in zip(rows["lang"], rows["text"]):
                held[language].update(set(text_terms(text)))
                if len(held[language]) > HELD:
                    yield frame(language, held.pop(language))
        for language, counts in held.items():
            if counts:
                yield frame(language, counts)

    def frame(language: str, counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"lang": language, "term": [t.decode() for t in counts], "n": np.fromiter(counts.values(), np.int64)})

    return docs.select("lang", "text").mapInPandas(seen, "lang string, term string, n long").groupBy("lang", "term").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_documents).select("lang", "term")


def count_terms(docs: DataFrame, terms: DataFrame, groups: list[tuple[str, str]],
                sizes: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Occurrences by group and slot (group, slot, n; none is 0), and the terms with their slots."""
    spark = docs.sparkSession
    tables = TermTables(sizes)
    counts_path, slots_path = scratch_path(spark, "term-counts"), scratch_path(spark, "term-slots")
    spark.createDataFrame([], "group int, slot long, n long").write.parquet(counts_path)
    spark.createDataFrame([], "slot long, item string").write.parquet(slots_path)
    numbers = {group: i for i, group in enumerate(groups)}

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for language, own in rows.groupby("lang")["term"]:
                keys = term_keys(language, [t.encode() for t in own])
                yield pd.DataFrame({"table": tables.table_of(language, keys), "key": [k.tobytes() for k in keys], "item": own})

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        table = PerfectHash(np.frombuffer(b"".join(rows["key"]), np.uint64).reshape(-1, 2))
        return pd.DataFrame({"table": rows["table"][:1], "hash": [pickle.dumps(table)]})

    held = _saved(terms.mapInPandas(keyed, "table long, key binary, item string"), "terms")
    for start in range(0, sum(tables.parts.values()), SENT):
        some = held.where(F.col("table").between(start, start + SENT - 1))
        found = some.select("table", "key").groupBy("table").applyInPandas(built, "table long, hash binary").collect()
        tables.tables = {r["table"]: pickle.loads(r["hash"]) for r in found}
        shared = spark.sparkContext.broadcast(tables)
        tables.tables = {}

        def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for number, own in rows.groupby("table"):
                    keys = np.frombuffer(b"".join(own["key"]), np.uint64).reshape(-1, 2)
                    yield pd.DataFrame({"slot": (number << PLACE) + shared.value.tables[number].find(keys), "item": own["item"]})

        def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            arrays: dict[tuple[int, int], np.ndarray] = {}
            cells = 0
            for rows in batches:
                for (language, source), own in rows.groupby(["lang", "source"]):
                    counts: Counter[bytes] = Counter()
                    for text in own["text"]:
                        counts.update(text_terms(text))
                    times = np.fromiter(counts.values(), np.int64)
                    for number, at, slots in shared.value.find(language, term_keys(language, [*counts])):
                        place = numbers[language, source], number
                        if place not in arrays:
                            arrays[place] = np.zeros(len(shared.value.tables[number]), np.int64)
                            cells += len(arrays[place])
                        arrays[place][slots] += times[at]
                    if cells > CELLS:
                        yield from frames(arrays)
                        arrays, cells = {}, 0
            yield from frames(arrays)

        def frames(arrays: dict[tuple[int, int], np.ndarray]) -> Iterator[pd.DataFrame]:
            for (group, number), own in arrays.items():
                slots = np.flatnonzero(own)
                yield pd.DataFrame({"group": np.int32(group), "slot": (number << PLACE) + slots, "n": own[slots]})

        some.mapInPandas(placed, "slot long, item string").write.mode("append").parquet(slots_path)
        docs.mapInPandas(counted, "group int, slot long, n long").groupBy("group", "slot").agg(
            F.sum("n").alias("n")).write.mode("append").parquet(counts_path)
        shared.unpersist()
    return spark.read.parquet(counts_path), spark.read.parquet(slots_path)


def compare_sources(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source",
                    least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """For each source of each language: how far it is from the others, and the terms that set it apart.

    Nulls count as empty text, which is a language and a source of its own. A language keeps the
    terms found in at least ``least_documents`` of its documents. A term's share in a source is
    ``1 + floor(10^9 * (n + 1) / (all n + terms kept))``, and so is its share in the language; p
    differs from q by ``floor((p - q)^2 / q)``. Rows with part ``pair`` name another source as
    ``item``, with the difference from it summed over all kept terms as ``value``; rows with part
    ``term`` name terms more frequent in the source than in the language, at most ``most_terms``.
    ``rank`` goes by falling value, then by item. All figures are whole numbers and exact.
    """
    spark = docs.sparkSession
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(blank(language).alias("lang"), blank(source).alias("source"), blank(text).alias("text"))
    # Sources are few enough to be listed here, since every pair of them makes a row of the result.
    groups = sorted(tuple(r) for r in docs.select("lang", "source").distinct().collect())
    terms = _saved(common_terms(docs, least_documents), "common-terms")
    sizes = {r["lang"]: r["count"] for r in terms.groupBy("lang").count().collect()}
    counts, slots = count_terms(docs, terms, groups, sizes)
    totals = {r["group"]: r["n"] for r in counts.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    members: dict[str, list[int]] = defaultdict(list)
    for i, (name, _) in enumerate(groups):
        members[name].append(i)
    width = max(1, min(BLOCK, BLOCK_CELLS // max(map(len, members.values()), default=1)))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        name = groups[rows["group"].iloc[0]][0]
        own = np.array(members[name])
        found, column = np.unique(rows["slot"], return_inverse=True)
        n = np.zeros((len(own), len(found)), np.int64)
        n[np.searchsorted(own, rows["group"]), column] = rows["n"]
        every = np.array([totals.get(i, 0) for i in own])
        p = shares(n + 1, (every + sizes[name])[:, None])
        q = shares(n.sum(axis=0) + 1, every.sum() + sizes[name])
        parts = []
        for i, group in enumerate(own):
            apart = ((p[i] - p) ** 2 // p).sum(axis=1)
            parts.append(pd.DataFrame({"group": group, "other": own, "slot": -1, "value": apart}).drop(i))
            at = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = (p[i, at] - q[at]) ** 2 // q[at]
            if len(at) > most_terms:  # equal values stay, as their order goes by the terms themselves
                best = value >= np.partition(value, -most_terms)[-most_terms]
                at, value = at[best], value[best]
            parts.append(pd.DataFrame({"group": group, "other": -1, "slot": found[at], "value": value}))
        return pd.concat(parts)

    table, place = F.shiftright("slot", PLACE), F.col("slot").bitwiseAND((1 << PLACE) - 1)
    differences = _saved(counts.groupBy(table.alias("table"), F.floor(place / width).alias("block")).applyInPandas(
        compared, "group int, other int, slot long, value long"), "source-differences")
    names = spark.createDataFrame([(i, *g) for i, g in enumerate(groups)], "group int, lang string, source string")
    others = names.select(F.col("group").alias("other"), "lang", F.col("source").alias("item"))
    apart = differences.where("other >= 0").groupBy("group", "other").agg(F.sum("value").alias("value"))
    pairs = names.join(others, "lang").where("group <> other").join(apart, ["group", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    telling = differences.where("other < 0").join(slots, "slot").join(names, "group").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value")
    return ranked.union(top_k_per_group(telling, ["lang", "source"], order, most_terms, split_by=["item"]))
