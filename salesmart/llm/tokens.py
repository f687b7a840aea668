"""Token counts by byte-pair merging, without making token identifiers.

A piece of text starts as one symbol per byte. Its adjacent pairs wait in a heap by merge
rank; the lowest is merged, over and over, in a linked list of symbols. The count is the
number of first symbols less the merges. Pieces recur, so each task keeps a bounded memory
of their counts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: White space, as Unicode defines it: outside ASCII, and all of it.
WIDE_WHITE = "\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WHITE = f"\\t-\\r {WIDE_WHITE}"
#: How byte-level vocabularies part text before merging.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: A space between two characters that are not white space: a piece always starts there.
LONE_SPACE = re.compile(f"(?<![{WHITE}]) (?![{WHITE}])")
RARE_WHITE = re.compile(f"[\\t\\x0b-\\r{WIDE_WHITE}]")
#: A task's memory of pieces is emptied when it holds this many.
REMEMBERED = 600_000


def space_parts(text: str) -> list[str]:
    """Part a text at its lone spaces, which are left out: every part but the first stands for a space and itself."""
    if "  " in text or " \n" in text or "\n " in text or RARE_WHITE.search(text):
        return LONE_SPACE.split(text)
    return text.split(" ")


class Remembered(dict):
    """What ``work`` gives for each part of a text, worked out when first asked for."""

    def __init__(self, work: Callable[[str], object]):
        super().__init__()
        self.work = work

    def __missing__(self, part: str) -> object:
        found = self[part] = self.work(" " + part)
        return found

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class MergeCounter:
    """Counts tokens with the merges and special strings of a tokenizer file in JSON form."""

    def __init__(self, vocabulary: bytes):
        model = json.loads(vocabulary)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.symbols = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        special = [re.escape(t["content"]) for t in model["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.counts = Remembered(self.pieces_count)

    def piece_count(self, piece: str) -> int:
        """Tokens of one piece: its bytes less the merges that can be made, lowest rank first, leftmost first."""
        texts = list(piece.encode().decode("latin-1").translate(self.symbols))
        count = end = len(texts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = self.ranks
        heap = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(texts, texts[1:])) if pair in ranks]
        heapify(heap)
        while heap:
            _, i, a, b = heappop(heap)
            j = after[i]
            # Pairs whose symbols have since been merged are skipped.
            if j >= end or texts[i] != a or texts[j] != b:
                continue
            texts[i], texts[j], after[i] = a + b, "", after[j]
            if after[j] < end:
                before[after[j]] = i
            count -= 1
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (rank := ranks.get(pair := (texts[left], texts[right]))) is not None:
                    heappush(heap, (rank, left, *pair))
        return count

    def pieces_count(self, text: str) -> int:
        return sum(map(self.piece_count, PIECE.findall(text)))

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special string in it is one."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, filter(None, parts)))
        first, *others = space_parts(text)
        total = self.pieces_count(first) + sum(map(self.counts.__getitem__, others))
        self.counts.trim()
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: bytes) -> MergeCounter:
    return MergeCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row with n_bytes and n_tokens of its whole text; null counts as empty.

    ``vocabulary_file`` is a byte-level BPE tokenizer file in JSON form, read once and sent
    to the tasks. Counts are those of the tokenizer without added begin or end tokens.
    """
    with open(vocabulary_file, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary.value)
        for rows in batches:
            yield rows.drop(columns="_text").assign(n_tokens=[counter.count(t) for t in rows["_text"]])

    body = F.coalesce(F.col(text), F.lit(""))
    asked = docs.select(*carry, F.octet_length(body).cast("long").alias("n_bytes"), body.alias("_text"))
    schema = asked.drop("_text").schema.add("n_tokens", "long")
    return asked.mapInPandas(counted, schema)
