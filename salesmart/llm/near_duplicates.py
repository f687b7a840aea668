"""Near-duplicate documents by SetSketch registers over word shingles.

1. Each document's shingle set becomes a row of registers: for every register, the least
   of the shingles' exponentially distributed hashes, kept as a power of a base. Sketches
   of parts merge by taking the larger register, and equal sets have equal sketches.
2. Documents with equal sets form a class, of which one stands for all.
3. Registers are taken in bands. Classes that agree in a whole band share a bucket. Each is
   compared in full with the most central class it meets, the one that shares most buckets
   with others; similar ones are linked, and links form components.
4. Links may be left between classes that met but lie in different components. For two with
   the same centre, what each shares with it and a bitmap of the rest of its set bound what
   they can share. Nearly all pairs of a large group fail that bound and are never formed.
5. The similarity of the others is estimated by likelihood from all registers and both set
   sizes. Unlikely pairs go; the rest are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shingles import shingle_sets
from salesmart.operators.graph import connected_components
from salesmart.session import scratch_path

#: Links join sets with a Jaccard similarity of this percentage or more.
LEAST_PERCENT = 75
#: Two sets at the threshold agree in a given band with chance 0.75 ** 4; they miss all 28 once in 40,000 times.
BANDS, ROWS = 28, 4
REGISTERS = BANDS * ROWS
#: The sketch's base, rate and largest register value.
BASE, RATE, MOST = 1.001, 20.0, 2**16 - 1
#: Pairs estimated below this are not compared in full: five standard errors under the threshold.
LEAST_ESTIMATE = LEAST_PERCENT / 100 - 5 * (0.75 * 0.25 / REGISTERS) ** 0.5
#: Bits of the map of what a set has beside its centre's shingles.
REST_BITS = 512
#: Shingles hashed at once.
BLOCK = 4096
#: Pairs estimated at once.
PAIRS = 1000


@lru_cache(maxsize=1)
def _hashes() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(7)
    return (random.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of one set of shingles; those of a union are the larger of two sets' registers."""
    factors, shifts = _hashes()
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(values), BLOCK):
        np.minimum(least, (values[at:at + BLOCK] * factors + shifts).min(axis=1), out=least)
    # A uniform hash as an exponential one, which keeps the order; then its power of the base.
    spread = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, MOST).astype("<u2")


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, from registers (a row per pair) and set sizes.

    A register of one set is the larger when the least hash of the union is its own, which
    happens with a chance that follows from the similarity and the sizes.
    """
    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    share = (size_a / (size_a + size_b))[:, None]
    steps = np.linspace(0, 1, 101)[None, :]
    similarity = steps * np.minimum(share / (1 - share), (1 - share) / share)
    larger_a = np.clip(chance(share - (1 - share) * similarity), 1e-9, 1)
    larger_b = np.clip(chance(1 - share - share * similarity), 1e-9, 1)
    equal = np.clip(1 - larger_a - larger_b, 1e-9, 1)
    above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    likelihood = above * np.log(larger_a) + below * np.log(larger_b) + (a.shape[1] - above - below) * np.log(equal)
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        sizes, marks, registers = [], [], []
        for shingles in shingle_sets(rows["_text"]):
            sizes.append(len(shingles))
            marks.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            registers.append(sketch(shingles).tobytes())
        yield pd.DataFrame({"document": rows["document"], "n_shingles": sizes, "set_mark": marks, "registers": registers})


def _estimated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), PAIRS):
            pairs = batch.iloc[at:at + PAIRS]
            a, b = (np.frombuffer(b"".join(pairs[c]), dtype="<u2").reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            estimate = estimate_similarity(a, b, pairs["size_a"].to_numpy(), pairs["size_b"].to_numpy())
            yield pairs.loc[estimate >= LEAST_ESTIMATE, ["a", "b"]]


def _bitmap(shingles: np.ndarray) -> list[int]:
    bits = np.zeros(REST_BITS, dtype=np.uint8)
    bits[shingles % np.uint64(REST_BITS)] = 1
    return np.packbits(bits).view(np.int64).tolist()


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles the sets of a and b share, and bitmaps of those that only b has and only a has."""
    for pairs in batches:
        shared, rest, lacks = [], [], []
        for a, b in zip(shingle_sets(pairs["text_a"]), shingle_sets(pairs["text_b"])):
            own = np.setdiff1d(b, a, assume_unique=True)
            shared.append(len(b) - len(own))
            rest.append(_bitmap(own))
            lacks.append(_bitmap(np.setdiff1d(a, b, assume_unique=True)))
        yield pairs[["a", "b"]].assign(shared=shared, rest=rest, lacks=lacks)


def _similar(shared: Column, size_a: Column, size_b: Column) -> Column:
    """Whether sets of these sizes that share so many shingles are similar enough."""
    return 100 * shared >= LEAST_PERCENT * (size_a + size_b - shared)


def _side(table: DataFrame, name: str, *columns: str) -> DataFrame:
    return table.select(F.col("document").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def compare_sets(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents with the number of shingles they share and maps of b's others and of a's."""
    with_texts = pairs.join(_side(texts, "b", "text"), "b").join(_side(texts, "a", "text"), "a")
    kind = texts.schema["document"].dataType.simpleString()
    return with_texts.mapInPandas(_compared, f"a {kind}, b {kind}, shared long, rest array<long>, lacks array<long>")


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs that may be similar enough by their registers."""
    with_sketches = pairs.join(_side(classes, "a", "size", "registers"), "a").join(_side(classes, "b", "size", "registers"), "b")
    kind = classes.schema["document"].dataType.simpleString()
    return with_sketches.mapInPandas(_estimated, f"a {kind}, b {kind}")


def pairs_across(rows: DataFrame, key: str, condition: Column) -> DataFrame:
    """Pairs (a, b) of documents with the same key in different components, where the condition holds for rows a and b.

    A key's largest component is compared with the other ones only, never with itself, so
    a large group of copies costs no more than one look at each of its rows per outsider.
    """
    parts = rows.groupBy(key, "component").agg(F.count("*").alias("n"))
    largest = parts.groupBy(key).agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                                     F.count("*").alias("parts")).where("parts > 1").drop("parts")
    rows = rows.join(largest, key)
    a, b = rows.where("component <> largest").alias("a"), rows.alias("b")
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.component") < F.col("b.component"))
    return a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col("a.component") != F.col("b.component")) & once & condition).select(
        F.least("a.document", "b.document").alias("a"), F.greatest("a.document", "b.document").alias("b"))


def open_pairs(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs that may be similar and are not yet in one component.

    ``members`` holds (document, bucket). ``placed`` has a row per document: component,
    size, centre, shared (shingles it has in common with the centre), rest (a map of its others) and
    lacks (a map of the centre's others).
    """
    bits = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseAND(F.bitwise_not(j)))), F.lit(0), lambda m, n: m + n)
    # Every bit that only one map has stands for at least one shingle that the other set lacks.
    beside = F.least(*[F.col(f"{x}.size") - F.col(f"{x}.shared") - bits(F.col(f"{x}.rest"), F.col(f"{y}.rest")) for x, y in ("ab", "ba")])
    common = F.least("a.shared", "b.shared")
    # Of what one has in common with the centre, the other lacks a shingle for every bit that only its map has.
    within = F.least(*[F.col(f"{x}.shared") - bits(F.col(f"{y}.lacks"), F.col(f"{x}.lacks")) for x, y in ("ab", "ba")])
    sizes = (F.col("a.size"), F.col("b.size"))
    # The cheap bound without the maps comes first.
    possible = _similar(F.least(common + F.least(sizes[0] - F.col("a.shared"), sizes[1] - F.col("b.shared")), *sizes), *sizes) & \
        _similar(within + beside, *sizes)
    same = pairs_across(placed, "centre", possible)
    met = members.join(placed.select("document", "component", "size", "centre"), "document")
    mixed = met.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                      F.min("centre").alias("first"), F.max("centre").alias("last")).where("low < high and first < last")
    met = met.join(mixed.select("bucket"), "bucket", "left_semi")
    other = pairs_across(met, "bucket", (F.col("a.centre") != F.col("b.centre")) & _similar(F.least(*sizes), *sizes))
    return same.union(other).distinct()


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document: the id column, n_shingles and component_id, the smallest id linked with it directly or through others.

    A document without words, or with null text, has no shingles and is its own component.
    Ids should be unique and not null: rows that share an id are taken as one document in
    links, and rows without one each stay alone. Steps are written to the shared checkpoint
    folder, so a lost executor costs its current tasks only.
    """
    asked = docs.select(F.col(id_column).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    kind = asked.schema["document"].dataType.simpleString()
    sketches = _saved(asked.mapInPandas(
        _sketched, f"document {kind}, n_shingles long, set_mark binary, registers binary"), "sketches")
    filled = sketches.where("n_shingles > 0 and document is not null")
    marks = filled.groupBy("set_mark").agg(F.min("document").alias("first"))
    classes = filled.join(marks.select(F.col("first").alias("document"), "set_mark"), ["document", "set_mark"], "left_semi") \
        .dropDuplicates(["document"])

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    members = classes.select("document", F.explode(band).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _saved(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("document").agg(F.sum("n").alias("centrality"))
    texts = _saved(asked.join(central.select("document").hint("shuffle_hash"), "document", "left_semi")
                   .withColumnRenamed("_text", "text"), "texts")
    classes = _saved(classes.join(central, "document").withColumnRenamed("n_shingles", "size"), "classes")

    weight = F.struct("centrality", "document")
    centres = members.join(central, "document").groupBy("bucket").agg(F.max(weight).alias("centre"))
    stars = members.join(centres, "bucket").groupBy("document").agg(F.max("centre")["document"].alias("centre"))
    compared = _saved(compare_sets(stars.select(F.col("centre").alias("a"), F.col("document").alias("b")), texts), "stars")
    placed = classes.select("document", "size").join(compared.withColumnRenamed("b", "document"), "document").withColumnRenamed("a", "centre")
    centre_sizes = classes.select(F.col("document").alias("centre"), F.col("size").alias("centre_size"))
    links = _saved(placed.join(centre_sizes, "centre").where(_similar(F.col("shared"), F.col("size"), F.col("centre_size")))
                   .select(F.col("centre").alias("a"), F.col("document").alias("b")), "links")
    found = connected_components(links)
    placed = _saved(placed.join(found, F.col("document") == F.col("node"), "left").select(
        "document", "size", "centre", "shared", "rest", "lacks", F.coalesce("component", "document").alias("component")), "placed")

    rest = likely_pairs(open_pairs(members.select("document", "bucket"), placed), classes)
    sizes = [classes.select(F.col("document").alias(c), F.col("size").alias(f"size_{c}")) for c in "ab"]
    more = compare_sets(rest, texts).join(sizes[0], "a").join(sizes[1], "b").where(
        _similar(F.col("shared"), F.col("size_a"), F.col("size_b"))).select("a", "b")
    final = connected_components(links.union(more))

    grouped = marks.join(final, F.col("first") == F.col("node"), "left").select(
        "set_mark", F.coalesce("component", "first").alias("component_id"))
    alone = F.col("n_shingles") == 0
    return sketches.join(grouped, "set_mark", "left").select(
        F.col("document").alias(id_column), "n_shingles",
        F.when(alone | F.col("document").isNull(), F.col("document")).otherwise(F.col("component_id")).alias("component_id"))
