"""Word shingles of many texts at once, as 64-bit numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words per shingle.
WIDTH = 5
#: Texts are worked on in groups of about this many bytes, each of which takes some 50 bytes of memory meanwhile.
CHUNK_BYTES = 500_000

_random = np.random.default_rng(20)
_letters = _random.integers(0, 2**64, 256, dtype=np.uint64)
_letters[65:91] = _letters[97:123]  # A-Z as a-z
_white = np.zeros(256, dtype=bool)
_white[[32, *range(9, 14)]] = True
_places = _random.integers(0, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_base = np.uint64(0x9E3779B97F4A7C15)
_inverse = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_shingles(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The distinct shingles of each UTF-8 text, sorted: runs of five words, or all words if there are fewer.

    Words are parted by ASCII white space and A-Z count as a-z. A word's number is a
    polynomial over its bytes, so running sums give those of all words in a few passes.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_letters[data] * _powers(_base, len(data)), dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _white[data]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    words = mixed((sums[ends] - sums[starts]) * _powers(_inverse, len(data) + 1)[starts])
    bounds = np.searchsorted(starts, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    runs = np.zeros(max(len(words) - WIDTH + 1, 0), dtype=np.uint64)
    for i in range(WIDTH if len(runs) else 0):
        runs += words[i:i + len(runs)] * _places[i]
    runs = mixed(runs)
    for first, last in zip(bounds, bounds[1:]):
        n = last - first
        if n >= WIDTH:
            yield np.unique(runs[first:last - WIDTH + 1])
        elif n:
            yield mixed(np.sum(words[first:last] * _places[:n], dtype=np.uint64, keepdims=True) + np.uint64(n))
        else:
            yield np.empty(0, dtype=np.uint64)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """``text_shingles`` of any number of texts, in groups of bounded size."""
    part, size = [], 0
    for t in texts:
        part.append(t.encode())
        size += len(part[-1])
        if size > CHUNK_BYTES:
            yield from text_shingles(part)
            part, size = [], 0
    if part:
        yield from text_shingles(part)
