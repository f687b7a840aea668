"""Minimal perfect hashing: every key of a fixed set gets a slot of its own, without gaps."""

from __future__ import annotations

import numpy as np

from salesmart.llm.shingles import mixed


class PerfectHash:
    """Slots for distinct 128-bit keys, given as rows of two 64-bit numbers.

    Keys go through levels of bit tables, each twice as long as the keys that reach it. A key
    alone on its bit stays there; the others go on to the next level. A key's slot is the
    number of set bits before its own. Keys are stored by slot, so that foreign ones are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, tables = [], []
        left = keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            at = self._places(left, len(self.sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
            self.sizes.append(size)
            left = left[~alone[at]]
        self.bits = np.concatenate([*tables, np.zeros(1, np.uint64)])
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)]).astype(np.int32)
        self.keys = np.zeros((0, 2), np.uint64)
        slots = self._slots(keys)
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] + mixed(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key if it is one of the set, else any slot or -1."""
        slots = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._places(keys[open_], level, size) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[here]] = (self.before[at >> 6] + below)[here]
            open_, start = open_[~here], start + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for those that are not of the set."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = (self.keys[slots[known]] == keys[known]).all(axis=1)
        return np.where(known, slots, -1)
