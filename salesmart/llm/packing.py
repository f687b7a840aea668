"""Pack documents into training windows by the sum-of-squares rule.

Documents come one after another. The full windows of a long one go out at once; its rest
is placed into a partly filled window. An array holds how many open windows have each fill
level, and the rest goes where the sum of the squares of these counts comes out smallest,
which keeps levels in stock that later documents can complete. Each task packs the
documents of its own partition, so nothing is shuffled, and reruns give the same windows.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tokens import Remembered, space_parts

WINDOW = 2048
#: Follows every document.
END_ID = 1
#: Open windows hold at most this many ids per task; beyond it they are completed by cutting.
MOST_OPEN_IDS = 4_000_000
#: A task gives its results in tables of about this many bytes of ids.
BATCH_BYTES = 16_000_000
#: How byte-level vocabularies part text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

PIECES = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class Encoder:
    """Token ids of texts, as little-endian 32-bit numbers, from a rank file."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.special = struct.pack("<I", len(table))
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.parts = Remembered(self.ids)

    def ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; the end-of-text string in it is the id after the last rank."""
        if SPECIAL in text:
            return self.special.join(map(self.encode, text.split(SPECIAL)))
        first, *others = space_parts(text)
        found = self.ids(first) + b"".join(map(self.parts.__getitem__, others))
        self.parts.trim()
        return found


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> Encoder:
    return Encoder(ranks)


class Packer:
    """Windows of one task. A piece is (document, start, ids, doc_tokens)."""

    def __init__(self, first_window: int, window: int = WINDOW):
        self.window, self.next_id = window, first_window
        self.counts = np.zeros(window + 1, dtype=np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(window + 1)]
        self.open_ids = 0
        self.done: list[tuple] = []
        self.done_bytes = 0

    def level_for(self, size: int) -> int:
        """The fill level, 0 for a new window, where ``size`` ids raise the sum of squared counts least; ties: the fullest."""
        room = self.window - size
        counts = self.counts
        # What the sum gains when a window moves from level h to h + size, ...
        change = 2 * (counts[size:self.window + 1] - counts[:room + 1] + 1)
        change[room] = 1 - 2 * counts[room]  # ... is completed and so no longer counted, ...
        change[0] = 1 + 2 * counts[size]  # ... or is new.
        usable = counts[:room + 1] > 0
        usable[0] = True
        change = np.where(usable, change, np.iinfo(np.int64).max)
        return room - int(np.argmin(change[::-1]))

    def close(self, pieces: list[tuple]) -> None:
        at = 0
        for document, start, ids, total in pieces:
            n = len(ids) // 4
            self.done.append((document, start, n, ids, total, self.next_id, at))
            self.done_bytes += len(ids)
            at += n
        self.next_id += 1

    def add(self, document: object, ids: bytes) -> None:
        total, step = len(ids) // 4, 4 * self.window
        whole = len(ids) // step * step
        for at in range(0, whole, step):
            self.close([(document, at // 4, ids[at:at + step], total)])
        if size := total - whole // 4:
            level = self.level_for(size)
            pieces = self.open[level].pop() if level else []
            self.counts[level] -= level > 0
            pieces.append((document, whole // 4, ids[whole:], total))
            self.open_ids += size
            if level + size == self.window:
                self.open_ids -= self.window
                self.close(pieces)
            else:
                self.counts[level + size] += 1
                self.open[level + size].append(pieces)
            if self.open_ids > MOST_OPEN_IDS:
                self.finish()

    def finish(self) -> None:
        """Complete the open windows from each other, fullest first, by cutting; only the last can stay partly filled."""
        waiting = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        pieces, room = [], self.window
        for document, start, ids, total in waiting:
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                pieces.append((document, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if room == 0:
                    self.close(pieces)
                    pieces, room = [], self.window
        if pieces:
            self.close(pieces)
        self.counts[:] = 0
        self.open = [[] for _ in range(self.window + 1)]
        self.open_ids = 0

    def take(self, columns: list[str]) -> pd.DataFrame:
        rows, self.done, self.done_bytes = self.done, [], 0
        return pd.DataFrame(rows, columns=columns)


def pack_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Cut every text's token ids, with an end id, into pieces and lay them out in windows of ``window`` ids.

    A row per piece: the id column, start (ids of the document before it), length, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset (place in its window). Every
    id lies in exactly one piece, and each task leaves at most one window short. Null and
    empty texts are the end id alone; rows with the same id, or none, are packed each.
    ``rank_file`` is a byte-level BPE vocabulary as ranks, read once and sent to the tasks.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    asked = docs.select(F.col(id_column).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    columns = ["document", *[c.split()[0] for c in PIECES.split(", ")]]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(ranks.value), struct.pack("<I", END_ID)
        packer = Packer(TaskContext.get().partitionId() << 40, window)
        for rows in batches:
            for document, body in zip(rows["document"].astype(object).where(rows["document"].notna(), None), rows["text"]):
                packer.add(document, encoder.encode(body) + end)
                if packer.done_bytes > BATCH_BYTES:
                    yield packer.take(columns)
        packer.finish()
        yield packer.take(columns)

    kind = asked.schema["document"].dataType.simpleString()
    return asked.mapInPandas(packed, f"document {kind}, {PIECES}").withColumnRenamed("document", id_column)
