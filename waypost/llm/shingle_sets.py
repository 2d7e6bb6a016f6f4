"""Array operations for the Jaccard join: shingle a shard of texts and compare the sets within a tile."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from waypost.llm.arrays import (
    lengths_to_offsets,
    mix64,
    is_run_start,
    offsets_to_segment_ids,
    spread,
    unpack_column,
)
from waypost.llm.words import ASCII_SPACES, split_words

_SIGNATURE_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array, with per-text offsets."""
    words = split_words(texts, ASCII_SPACES)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_numpy(False)), np.uint64
    )
    # Zero-pad each text so that one with fewer than `width` words still produces one shingle.
    padded = np.insert(
        word_hashes[words.numbers], np.repeat(words.text_bounds[1:], width), 0
    )
    rolling_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for shift in range(width):
        rolling_hashes *= 0x9E3779B97F4A7C15
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    word_counts = np.diff(words.text_bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    starts = words.text_bounds[:-1] + width * np.arange(len(word_counts))
    shingles = mix64(rolling_hashes[spread(starts, starts + shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap signature per set by toggling the bit that each shingle hashes to.

    Shared shingles cancel in the XOR of two bitmaps, so its popcount is a lower bound on the size
    of the sets' symmetric difference.
    """
    words_per_bitmap = (
        1 + int(np.diff(offsets).max()) * _SIGNATURE_BITS_PER_SHINGLE // 64
    )
    bitmaps = np.zeros((len(offsets) - 1) * words_per_bitmap, np.uint64)
    word_indices = offsets_to_segment_ids(offsets) * words_per_bitmap + (
        (shingles >> 6) % words_per_bitmap
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(-1, words_per_bitmap)


def find_edges_in_tiles(
    members: pa.Table, threshold: Fraction, emit_all_edges: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield (lower label, higher label, similarity) for similar left-right pairs within each tile.

    `members` must be sorted by `tile`. Pairs with the same `label` are skipped. Unless `emit_all_edges` is set,
    so are pairs that are already connected, and a tile of n near-duplicates takes n comparisons for n - 1 edges.
    """
    all_shingles, all_offsets = unpack_column(members["shingles"], np.uint64)
    columns = [
        members[name].to_numpy()
        for name in ("set_id", "label", "size", "is_left", "is_right", "is_home")
    ]
    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(members["tile"].to_numpy())), len(members)]
    ):
        ids, labels, sizes, is_left, is_right, is_home = (
            column[start:stop] for column in columns
        )
        shingles = all_shingles[all_offsets[start] : all_offsets[stop]]
        offsets = all_offsets[start : stop + 1] - all_offsets[start]
        bitmaps = compute_signatures(shingles, offsets)
        lengths = np.diff(offsets)
        components = labels.copy()
        for left in np.flatnonzero(is_left):
            min_overlap = -(
                -overlap_numerator * (sizes + sizes[left]) // overlap_denominator
            )
            # A pair of `is_home` members appears in both orders, so skip one of them.
            is_candidate = (
                is_right
                & (components != components[left])
                & ~(is_home & (ids < ids[left]))
            )
            candidates = np.flatnonzero(
                is_candidate & (np.minimum(lengths, lengths[left]) >= min_overlap)
            )
            hamming_distances = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[left]
            ).sum(axis=1, dtype=np.int64)
            left_shingles = shingles[offsets[left] : offsets[left + 1]]
            for right in candidates[
                (lengths[candidates] + lengths[left] - hamming_distances) // 2
                >= min_overlap[candidates]
            ]:
                if components[right] == components[left]:
                    continue
                overlap = _intersection_size(
                    left_shingles, shingles[offsets[right] : offsets[right + 1]]
                )
                if overlap >= min_overlap[right]:
                    yield *sorted(labels[[left, right]]), overlap / (
                        sizes[left] + sizes[right] - overlap
                    )
                    if not emit_all_edges:
                        components[components == components[right]] = components[left]


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
