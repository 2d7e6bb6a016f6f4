"""Suffix array and longest common prefix (LCP) array construction for a single shard, in NumPy."""

import numpy as np

from waypost.llm.arrays import is_run_start, stable_sort

_LANE_LENGTH = 32


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix start offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Each round sorts only the groups that are still tied, by the rank of the suffix after their common
    prefix. If `depth` is given, sorting stops once the order is correct for that many leading symbols.
    """
    size = len(symbols)
    keys, prefix_length = _pack_leading_symbols(symbols)
    order = np.arange(size)
    active_slots = np.arange(size)
    suffixes = np.arange(size)
    rank = np.zeros(size + 1, np.min_scalar_type(size))
    while len(active_slots):
        keys, permutation = stable_sort(keys)
        order[active_slots] = suffixes = suffixes[permutation]
        if depth is not None and prefix_length >= depth:
            break
        is_group_start = is_run_start(keys)
        rank[suffixes] = np.maximum.accumulate(active_slots * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        active_slots = active_slots[tied]
        suffixes = suffixes[tied]
        keys = np.cumsum(is_group_start[tied]) * (size + 1) + rank[
            np.minimum(suffixes + prefix_length, size)
        ].astype(np.int64)
        prefix_length *= 2
    return order


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length in bytes of each suffix in `order` with its predecessor, capped at `limit`.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per position, so comparison
    resumes from there. The text is split into short lanes that are processed in lockstep, comparing
    eight bytes at a time. `order` must be sorted on at least the first `limit` bytes.
    """
    size = len(order)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    predecessor = np.empty(size, np.int64)
    lcp = np.empty(size, np.int32)
    predecessor[order] = np.append(size, order)[:-1]
    match_lengths = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        positions = np.arange(step, size, _LANE_LENGTH)
        pred_positions = predecessor[positions]
        match_lengths = match_lengths[: len(positions)]
        # Suffixes tied up to `limit` are in arbitrary order, so reuse a capped match only if the same pair advanced by one.
        match_lengths[
            (match_lengths == limit)
            & (pred_positions != predecessor[positions - 1] + 1)
        ] = 0
        match_lengths = np.maximum(match_lengths - 1, 0)
        max_lengths = np.minimum(limit, size - np.maximum(positions, pred_positions))
        active_lanes = np.flatnonzero(match_lengths < max_lengths)
        while len(active_lanes):
            offset = match_lengths[active_lanes]
            diff_bits = (
                words[positions[active_lanes] + offset]
                ^ words[pred_positions[active_lanes] + offset]
            )
            match_lengths[active_lanes] = offset = offset + (
                np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            )
            active_lanes = active_lanes[
                (diff_bits == 0) & (offset < max_lengths[active_lanes])
            ]
        lcp[positions] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[order]


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key and return (keys, symbols per key). End of input sorts first."""
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    bits_per_symbol = max(int(codes[-1]).bit_length(), 1)
    width = max((63 - len(symbols).bit_length()) // bits_per_symbol, 1)
    padded = np.append(codes[symbols], np.zeros(width, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(width):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + len(symbols)]
    return keys, width
