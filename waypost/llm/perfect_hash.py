"""Minimal perfect hashing of 128-bit keys using about three bits per key, based on Limasset et al. (2017)."""

from dataclasses import dataclass

import numpy as np

from waypost.llm.arrays import RankedBits, lengths_to_offsets, mix64


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct keys, given as their high and low 64 bits, to slots 0 to n - 1 without collisions.

    Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys are
    rehashed into the next, smaller level. A key's slot is its bit's rank: the number of set bits before it.
    """

    level_sizes: list[int]
    bits: RankedBits

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        levels = []
        while len(high):
            size = len(high) * 3 // 2 + 8
            positions = _hash_to_slots(high, low, len(levels), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            levels.append(is_singleton)
            high = high[~is_singleton[positions]]
            low = low[~is_singleton[positions]]
        return cls(
            [len(level) for level in levels],
            RankedBits.of(np.concatenate([np.empty(0, bool), *levels])),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return the slot of each key. A key outside the original key set maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, (offset, size) in enumerate(
            zip(lengths_to_offsets(self.level_sizes), self.level_sizes)
        ):
            positions = offset + _hash_to_slots(
                high[pending], low[pending], level, size
            )
            is_hit = self.bits.is_set(positions)
            slots[pending[is_hit]] = self.bits.rank(positions[is_hit])
            pending = pending[~is_hit]
        return slots


def _hash_to_slots(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(low + mix64(high + level)) % size).astype(np.int64)
