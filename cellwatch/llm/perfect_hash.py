"""Minimal perfect hashing: distinct keys to the numbers from 0 without gaps, in a few bits a key."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Bits per key that a level spends; more bits mean fewer levels.
SPARENESS = 2


def _places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    """A pseudo-random bit for each 64-bit key, another one on each level."""
    x = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(bits)).astype(np.int64)


@dataclass
class PerfectHash:
    """Bit sets: a key belongs to the first level on which no other key of that level shares its bit."""

    levels: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build for distinct integer ``keys``, which may be none."""
        found = cls()
        while len(keys):
            bits = -(-SPARENESS * len(keys) // 64) * 64
            at = _places(keys, len(found.levels), bits)
            alone = np.bincount(at, minlength=bits) == 1
            found.levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        found.__post_init__()
        return found

    def __post_init__(self) -> None:
        ones = [np.cumsum(np.bitwise_count(words), dtype=np.int64) for words in self.levels]
        before = np.cumsum([0, *(o[-1] for o in ones)])
        self.size = int(before[-1])
        self.ranks = [np.concatenate([[0], o[:-1]]) + b for o, b in zip(ones, before)]

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  Other keys get some number too, or -1: compare the key stored there."""
        numbers = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            at = _places(keys[open_], level, len(words) * 64)
            word, bit = words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = word & bit != 0
            below = np.bitwise_count(word & (bit - np.uint64(1)))
            numbers[open_[hit]] = (ranks[at >> 6] + below)[hit]
            open_ = open_[~hit]
        return numbers
