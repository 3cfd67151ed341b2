"""Minimal perfect hashing of 64-bit keys in compact arrays."""

from __future__ import annotations

import numpy as np

from panelcast.llm.text import mix64

_SLACK = 2.0


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1`` in about four bits a key.

    Keys that fall alone into a slot of a bit array are settled there; the
    others go on to the next, smaller array.  A key's number is the count of
    set bits before its own.  A key that was not in the set gets -1 or some
    number, so callers compare a stored fingerprint.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        settled = 0
        while len(keys):
            slots = int(len(keys) * _SLACK) + 64
            slot = self._slot(keys, len(self.levels), slots)
            alone = np.bincount(slot, minlength=slots) == 1
            words = np.packbits(alone, bitorder="little")
            words = np.concatenate([words, np.zeros(-len(words) % 8, np.uint8)]).view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            before = settled + np.concatenate([[0], ranks[:-1]])
            self.levels.append((slots, words, before))
            settled += int(ranks[-1])
            keys = keys[~alone[slot]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        salted = mix64(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (salted % np.uint64(slots)).astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of ``keys``, -1 where a key is certainly not in the set."""
        result = np.full(len(keys), -1, np.int64)
        open_rows = np.arange(len(keys))
        for level, (slots, words, before) in enumerate(self.levels):
            slot = self._slot(keys[open_rows], level, slots)
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            found = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            result[open_rows[found]] = (before[word] + np.bitwise_count(lower))[found]
            open_rows = open_rows[~found]
        return result
