"""Minimal perfect hashing of 64-bit keys: n keys map to 0..n-1 without a clash."""

from __future__ import annotations

import numpy as np

SPREAD = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each key on a level, by a multiply-and-fold mix that differs from level to level."""
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (2 * level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits: a key sits on the first level where no other key shares its slot.

    Its number is the rank of that bit, so n keys use about four bits each and no
    stored keys.  A key that was not in the built set gets some number or -1.
    """

    def __init__(self, levels: list[np.ndarray], ranks: list[np.ndarray]):
        self.levels, self.ranks = levels, ranks

    def packed(self) -> list[bytes]:
        """The bits of each level behind their number; eight times smaller than in memory."""
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        """The inverse of :meth:`packed`."""
        bits = [np.unpackbits(np.frombuffer(level, np.uint8, offset=8), count=int.from_bytes(level[:8], "little")).astype(bool) for level in levels]
        sizes = np.cumsum([0, *[level.sum() for level in bits]])
        return cls(bits, [(before + np.cumsum(level) - 1).astype(np.int32) for before, level in zip(sizes.tolist(), bits)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct unsigned 64-bit integers."""
        levels, ranks, before = [], [], 0
        while len(keys):
            size = SPREAD * len(keys)
            slots = _place(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            ranks.append((before + np.cumsum(alone) - 1).astype(np.int32))
            before += int(alone.sum())
            keys = keys[~alone[slots]]
        return cls(levels, ranks)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            slots = _place(keys[left], level, len(bits))
            hit = bits[slots]
            found[left[hit]] = ranks[slots[hit]]
            left = left[~hit]
        return found
