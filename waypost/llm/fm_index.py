"""An FM-index over the word IDs of one shard. All operations are vectorised over arrays of queries."""

import numpy as np

from waypost.llm.arrays import RankedBits, lengths_to_offsets
from waypost.llm.suffix_array import suffix_array

_SAMPLE_INTERVAL = 16


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, in the pointerless wavelet matrix layout.

    Mapping a position down through the levels leads to a symbol's leaf. The offset within that leaf
    is the symbol's rank: the number of times it occurs before the position.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in reversed(range(alphabet_size.bit_length())):
            is_set = symbols & (1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((bit, RankedBits.of(is_set), len(left)))
            symbols = np.concatenate([left, right])
        self._leaf_starts = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, bit_vector, zero_count in self._levels:
            is_set = bit_vector.is_set(positions)
            ranks = bit_vector.rank(positions)
            symbols = 2 * symbols + is_set
            positions = np.where(is_set, zero_count + ranks, positions - ranks)
        return symbols, positions - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, bit_vector, zero_count in self._levels:
            ranks = bit_vector.rank(positions)
            positions = np.where(
                symbols & (1 << bit), zero_count + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """A phrase search index over a sequence of positive integer symbols, based on its Burrows-Wheeler transform."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_positions = suffix_array(text)
        self._size = len(text)
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._transform = WaveletTree(
            text[suffix_positions - 1], len(self._smaller) - 1
        )
        is_sampled = suffix_positions % _SAMPLE_INTERVAL == 0
        self._sampled = RankedBits.of(is_sampled)
        self._samples = suffix_positions[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range [low, high) that matches each phrase `symbols[start:stop]`.

        Uses backward search, which stops for a phrase as soon as its range is empty. Every symbol
        in the phrases must occur in the indexed text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active_phrases = np.arange(len(starts))
        positions = stops - 1
        while len(active_phrases):
            symbol = symbols[positions]
            for bound in (low, high):
                bound[active_phrases] = self._smaller[symbol] + self._transform.rank(
                    symbol, bound[active_phrases]
                )
            is_active = (low[active_phrases] < high[active_phrases]) & (
                positions > starts[active_phrases]
            )
            active_phrases = active_phrases[is_active]
            positions = positions[is_active] - 1
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_INTERVAL):
            is_sampled = self._sampled.is_set(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~is_sampled])
            pending = pending[~is_sampled]
            rows = self._smaller[symbols] + ranks
        return positions
