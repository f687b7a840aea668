"""Spelling variants: words of a corpus that differ by one letter, and the common form of each.

Every word's possible one-letter edits are looked up in Bloom filters of the vocabulary,
one or more for each word length, that all tasks share. Only edits that seem to be words are
shuffled, to a join with the vocabulary that leaves just the true ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.shingles import mixed
from salesmart.session import scratch_path

#: Letters in Latin-1: A to Z in either case and all from U+00C0 to U+00FF. Only A to Z are lower-cased.
LETTERS = [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]
FOLD = bytes((b + 32 if b < 91 else b) if b in LETTERS else 32 for b in range(256))
#: A task hands on its word counts when it holds this many.
HELD = 200_000
#: Words in one filter at most, 64-bit slots per two words, and bits set for each word in its slot.
FILTER_WORDS, BITS = 1 << 20, 5
#: Filters sent to the tasks at once: 32 of up to 4 MB each, however large the vocabulary.
SENT = 32
#: Edits worked on at once, and words in a task.
EDITS, TASK_WORDS = 1 << 20, 50_000


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for words of at least so many letters that occur at least so often in all texts.

    A word is a longest run of Latin-1 letters, with A to Z lower-cased. Null texts have none.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for rows in batches:
            for t in rows["_text"]:
                counts.update(w for w in t.encode("latin-1", "replace").translate(FOLD).split() if len(w) >= least_letters)
                if len(counts) > HELD:
                    yield frame(counts)
                    counts.clear()
        if counts:
            yield frame(counts)

    def frame(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": np.fromiter(counts.values(), np.int64)})

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("_text"))
    return texts.mapInPandas(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_count)


def letter_marks(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A random number for each letter at its place; a word's key is their sum."""
    return mixed((places.astype(np.uint64) << np.uint64(8)) + letters + np.uint64(1))


def words_by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length: where its words are in ``words``, and their letters as a row each."""
    data = [w.encode("latin-1") for w in words]
    lengths = np.fromiter(map(len, data), np.int64, len(data))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        step = max(1, EDITS // max(1, int(length)))
        for i in range(0, len(at), step):
            part = at[i:i + step]
            yield part, np.frombuffer(b"".join(data[j] for j in part), np.uint8).reshape(len(part), length)


def word_keys(words: pd.Series) -> np.ndarray:
    keys = np.zeros(len(words), np.uint64)
    for at, letters in words_by_length(words):
        keys[at] = letter_marks(np.arange(letters.shape[1]), letters).sum(axis=1, dtype=np.uint64)
    return keys


def _places(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each key in a filter, and the bits it has there."""
    spread = mixed(keys)
    bits = np.zeros(len(keys), np.uint64)
    for i in range(BITS):
        bits |= np.uint64(1) << ((spread >> np.uint64(6 * i)) & np.uint64(63))
    return (spread >> np.uint64(32)) & np.uint64(slots - 1), bits


def build_filter(keys: np.ndarray) -> np.ndarray:
    """A blocked Bloom filter: each key sets a few bits of one slot."""
    table = np.zeros(1 << max(4, (len(keys) // 2).bit_length()), np.uint64)
    slot, bits = _places(keys, len(table))
    np.bitwise_or.at(table, slot, bits)
    return table


class Vocabulary:
    """Some of the filters of a vocabulary.

    Filters are numbered by word length: those of a length begin at ``first`` and are as many
    as ``parts`` says, its words dealt over them by key.
    """

    def __init__(self, lengths: dict[int, int], alphabet: np.ndarray):
        self.parts = {length: -(-n // FILTER_WORDS) for length, n in sorted(lengths.items())}
        self.first = dict(zip(self.parts, np.cumsum([0, *self.parts.values()]).tolist()))
        self.alphabet = alphabet
        self.filters: dict[int, np.ndarray] = {}

    def numbers(self, length: int) -> range:
        first = self.first.get(length, 0)
        return range(first, first + self.parts.get(length, 0))

    def filter_of(self, keys: np.ndarray, length: int) -> np.ndarray:
        return (keys >> np.uint64(20)) % np.uint64(self.parts[length]) + np.uint64(self.first[length])

    def may_hold(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Whether each key seems to be that of a word in the filters at hand."""
        found = np.zeros(len(keys), bool)
        number = self.filter_of(keys, length)
        for own in filter(self.filters.__contains__, self.numbers(length)):
            at = np.flatnonzero(number == own)
            slot, bits = _places(keys[at], len(self.filters[own]))
            found[at] = self.filters[own][slot] & bits == bits
        return found

    def likely_links(self, keys: np.ndarray, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys of words of one length, paired with those of their edits that seem to be words.

        Edits replace a letter by one that sorts later, or leave one out, so that each pair of
        words is found from one side only.
        """
        n, length = letters.shape
        places = np.arange(length)
        marks = letter_marks(places, letters)
        if any(i in self.filters for i in self.numbers(length)):
            step = max(1, EDITS // (n * len(self.alphabet)))
            for i in range(0, length, step):
                word, place, letter = np.nonzero(self.alphabet > letters[:, i:i + step, None])
                new = letter_marks(places[i:i + step, None], self.alphabet)
                edits = keys[word] - marks[word, place + i] + new[place, letter]
                hit = self.may_hold(edits, length)
                yield keys[word[hit]], edits[hit]
        if any(i in self.filters for i in self.numbers(length - 1)):
            # Letters after the one left out move up a place. Of equal letters in a row, only the first is left out.
            moved = letter_marks(np.maximum(places - 1, 0), letters)
            shifts = np.cumsum((moved - marks)[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
            after = np.concatenate([shifts[:, 1:], np.zeros((n, 1), np.uint64)], axis=1)
            first = np.concatenate([np.ones((n, 1), bool), letters[:, 1:] != letters[:, :-1]], axis=1)
            edits, source = (keys[:, None] - marks + after)[first], np.nonzero(first)[0]
            hit = self.may_hold(edits, length - 1)
            yield keys[source[hit]], edits[hit]


def _keyed(words: DataFrame) -> DataFrame:
    """The words with their length and key."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.assign(length=rows["word"].str.len(), key=word_keys(rows["word"]).view(np.int64))

    return words.select("word", "n").mapInPandas(add, "word string, n long, length int, key long")


def _saved(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def likely_links(words: DataFrame) -> DataFrame:
    """Pairs of keys (a, b) of keyed words that are probably one letter apart; none that is gets lost."""
    spark = words.sparkSession
    lengths = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()
    vocabulary = Vocabulary(lengths, np.array(sorted(ord(r["c"]) for r in letters), np.uint8))
    # Dealt over tasks by number of words, since each word takes long for its few bytes.
    dealt = words.select("word", "length", "key").repartition(max(1, -(-sum(lengths.values()) // TASK_WORDS)), "key")
    path = scratch_path(spark, "spelling-links")
    spark.createDataFrame([], "a long, b long").write.parquet(path)

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for length, own in rows.groupby("length")["key"]:
                yield pd.DataFrame({"filter": vocabulary.filter_of(own.to_numpy().view(np.uint64), length).astype(np.int32), "key": own})

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"filter": rows["filter"][:1], "bits": [build_filter(rows["key"].to_numpy().view(np.uint64)).tobytes()]})

    for start in range(0, sum(vocabulary.parts.values()), SENT):
        sent = range(start, start + SENT)
        own = [length for length in lengths if set(vocabulary.numbers(length)) & set(sent)]
        tables = words.where(F.col("length").isin(own)).select("length", "key").mapInPandas(
            numbered, "filter int, key long").where(F.col("filter").between(sent[0], sent[-1])).groupBy(
            "filter").applyInPandas(built, "filter int, bits binary").collect()
        vocabulary.filters = {r["filter"]: np.frombuffer(r["bits"], np.uint64) for r in tables}
        shared = spark.sparkContext.broadcast(vocabulary)
        vocabulary.filters = {}

        def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                keys = rows["key"].to_numpy().view(np.uint64)
                for at, letters in words_by_length(rows["word"]):
                    for a, b in shared.value.likely_links(keys[at], letters):
                        yield pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        near = dealt.where(F.col("length").isin([*own, *[length + 1 for length in own]]))
        near.mapInPandas(probed, "a long, b long").write.mode("append").parquet(path)
        shared.unpersist()
    return spark.read.parquet(path)


def follow_forms(forms: DataFrame) -> DataFrame:
    """For every ``word`` with a ``form``: the ``root`` where following forms ends. Ways double with each round."""
    roots = _saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = _saved(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")),
                       "spelling-roots")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with its near words, those exactly one inserted, deleted or replaced letter away.

    ``words`` holds each ``word`` once, of Latin-1 letters, with its number of occurrences
    ``n``. ``n_near`` counts near words. ``form`` is the most frequent one (of equals, the first
    in code-point order) if it occurs at least ``times`` as often as the word, else null, and
    ``form_n`` its ``n``. ``root`` is where following forms ends: the word itself without a form.
    """
    vocabulary = _saved(_keyed(words), "spelling-words")
    one, other = (vocabulary.select(F.col("key").alias(k), F.struct("word", "n").alias(f"{k}_word")) for k in "ab")
    # Keys may agree by chance, so the words themselves decide.
    pairs = likely_links(vocabulary).join(other, "b").join(one, "a").where(
        F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    sides = pairs.select(F.explode(F.array(
        F.struct(F.col("a_word.word").alias("word"), F.col("b_word").alias("near")),
        F.struct(F.col("b_word.word").alias("word"), F.col("a_word").alias("near")))).alias("side")).select("side.*")
    near = sides.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near.n")).alias("less"), "near.word")).alias("best"))
    common = -F.col("best.less") >= F.col("n") * times
    found = _saved(vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
