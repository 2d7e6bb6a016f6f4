"""Deduplicate long byte substrings with suffix arrays, keeping only the first occurrence.

A *window* is a substring of the minimum length within one document. Its *anchor* (minimizer) is the
short substring with the lowest hash, so equal windows have equal anchors. The job has four steps:

1. Count anchors across the corpus. A window whose anchor occurs once cannot be a duplicate.
2. Build a suffix array and an LCP array over the remaining text of each shard. This finds the
   repeats within the shard and yields its distinct windows in sorted order.
3. Shuffle the sorted windows as one *run* per anchor occurrence. Each anchor's runs from all
   shards are merged by binary search, marking the later of two equal windows as a repeat. This
   avoids an all-pairs shard comparison. Hot anchors are salted with the hash of the whole window.
4. Send the repeated spans back to their source shards and remove them.

Hashes are only used to partition windows. Equality is always checked on the actual bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from waypost.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    mix64,
    is_run_start,
    offsets_to_segment_ids,
    pack_column,
    spread,
    stable_sort,
    build_struct_lists,
    unpack_column,
)
from waypost.llm.shards import (
    COUNT_PACKET_SCHEMA,
    GlobalHashCounter,
    DocumentShards,
    to_packets,
)
from waypost.llm.suffix_array import compute_lcp_array, suffix_array
from waypost.session import get_shuffle_partitions

# Each row holds either a run or the `starts` and `stops` of the repeats found locally within a shard.
_RUN_SCHEMA = "route bigint, doc_id bigint, shard int, start bigint, text binary, offsets binary, starts binary, stops binary"
_REPEAT_SCHEMA = "shard int, starts binary, stops binary"
_REMOVAL_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

_CHUNK_SIZE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
_SHARDS_PER_RANGE = 8


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 2 * 2**20,
    merge_runs: int = 8_192,
) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also starts earlier in the corpus.

    Texts are read as UTF-8, and substrings never span documents. Earlier means in a document with a
    smaller integer `doc_id`, or at a lower offset in the same document. Occurrences may overlap and
    are all matched against the original input. Adds the columns `n_bytes`, `n_removed`, `spans` (the
    maximal removed byte ranges, end-exclusive) and `kept` (the remaining bytes). `kept` is binary
    because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty, and text shorter than `length` is unchanged. Null ids sort last, and
    rows with the same id are ordered by a hash of their text, so one of a set of duplicate rows keeps its bytes.
    `shard_bytes` and `merge_runs` limit task memory and never affect the result.
    """
    if not 1 <= length <= _CHUNK_SIZE:
        raise ValueError(f"The length must be between 1 and {_CHUNK_SIZE} bytes.")
    shards = DocumentShards.of(docs, shard_bytes)
    hash_counter = GlobalHashCounter(
        max(
            shards.count // _SHARDS_PER_RANGE, get_shuffle_partitions(docs.sparkSession)
        )
    )

    def count_local_anchors(shard: int, documents: pa.Table) -> pa.Table:
        return hash_counter.ask(
            shard, _find_anchors(*unpack_column(documents["text"]), length).hashes
        )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats in _merge_across_shards(batches, length):
            yield from repeats.to_batches()

    anchor_counts = hash_counter.answer(
        shards.scan(count_local_anchors, COUNT_PACKET_SCHEMA)
    )
    runs = shards.meet(
        anchor_counts,
        partial(_sort_shard, hash_counter, length, merge_runs),
        _RUN_SCHEMA,
    )
    by_route = runs.repartition(get_shuffle_partitions(docs.sparkSession), "route")
    repeats = by_route.sortWithinPartitions(
        "route", "doc_id", "shard", "start"
    ).mapInArrow(merge_partition, _REPEAT_SCHEMA)
    return shards.annotate(repeats, _remove_repeated_spans, _REMOVAL_SCHEMA)


class _Anchors(NamedTuple):
    """Anchor occurrences, each with the range of start offsets of the windows that share it."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce every sliding window of `width` values, doubling the window width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width = current_width + step
    return values


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    def combine(left: np.ndarray, right: np.ndarray, current_width: int) -> np.ndarray:
        return left * pow(0x9E3779B97F4A7C15, current_width, 2**64) + right

    return (
        _reduce_sliding_windows(data.astype(np.uint64), width, combine)
        * 0xBF58476D1CE4E5B9
    )


def _find_anchors(data: np.ndarray, doc_offsets: np.ndarray, length: int) -> _Anchors:
    anchor_length = max(length // 3 - 1, 1)
    is_window = np.ones(len(data), bool)
    is_window[
        spread(
            np.maximum(doc_offsets[1:] - length + 1, doc_offsets[:-1]), doc_offsets[1:]
        )
    ] = False
    window_count = len(data) - length + 1
    starts = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    positions = np.arange(_CHUNK_SIZE + length, dtype=np.uint64)
    # Chunks fit in the CPU cache, and a position within a chunk fits in the low bits of a hash.
    for chunk_start in range(0, window_count, _CHUNK_SIZE):
        chunk_hashes = _substring_hashes(
            data[chunk_start : chunk_start + _CHUNK_SIZE + length - 1], anchor_length
        )
        packed = (chunk_hashes & ~_POSITION_MASK) | positions[: len(chunk_hashes)]
        minimizers = _reduce_sliding_windows(
            packed,
            length - anchor_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        run_starts = np.flatnonzero(
            is_run_start(
                minimizers, is_window[chunk_start : chunk_start + len(minimizers)]
            )
        )
        starts.append(chunk_start + run_starts)
        hashes.append(chunk_hashes[minimizers[run_starts] & _POSITION_MASK])
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)
    stops = np.append(starts, window_count)[1:]
    is_valid = is_window[starts]
    return _Anchors(starts[is_valid], stops[is_valid], mix64(hashes[is_valid]))


def _sort_shard(
    census: GlobalHashCounter,
    length: int,
    merge_runs: int,
    shard: int,
    documents: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    """Return sorted runs of the shard's distinct windows, plus one row with its local repeats."""
    data, doc_offsets = unpack_column(documents["text"])
    anchors = _find_anchors(data, doc_offsets, length)
    global_counts = census.counts(anchors.hashes, answers)
    anchors, global_counts = (
        _Anchors(*(column[global_counts > 1] for column in anchors)),
        global_counts[global_counts > 1],
    )

    # `text` concatenates the candidate spans, and `source_positions` maps its bytes back to the shard.
    source_positions = spread(
        *merge_spans(anchors.starts, anchors.stops + length - 1, doc_offsets)[1:]
    )
    text = data[source_positions]
    window_counts = anchors.stops - anchors.starts
    anchor_starts = np.searchsorted(source_positions, anchors.starts)
    anchor_ids = np.full(len(text), -1, np.int32)
    anchor_ids[spread(anchor_starts, anchor_starts + window_counts)] = (
        offsets_to_segment_ids(lengths_to_offsets(window_counts))
    )

    is_window = anchor_ids >= 0
    windows = _first_occurrences(text, is_window, length)
    is_window[windows] = False
    repeat_starts = source_positions[is_window]
    local_repeats = _build_repeat_packets(
        np.full(len(repeat_starts), shard), repeat_starts, length
    )
    local_repeats = local_repeats.append_column(
        "route", local_repeats["shard"].cast(pa.int64())
    )

    _, hash_ids, local_counts = np.unique(
        anchors.hashes, return_inverse=True, return_counts=True
    )
    windows = windows[(global_counts > local_counts[hash_ids])[anchor_ids[windows]]]
    num_salts = -(-global_counts // merge_runs)
    salts = (_substring_hashes(text, length)[windows] >> 32).astype(
        np.int64
    ) % num_salts[anchor_ids[windows]]
    max_salts = num_salts.max(initial=1)
    run_keys, order = stable_sort(anchor_ids[windows] * max_salts + salts)
    windows = windows[order]
    run_starts = np.flatnonzero(is_run_start(run_keys))
    run_anchors, run_salts = np.divmod(run_keys[run_starts], max_salts)
    run_offsets = np.append(run_starts, len(windows))
    starts = np.minimum.reduceat(source_positions[windows], run_starts)
    stops = np.maximum.reduceat(source_positions[windows], run_starts) + length
    window_offsets = (
        source_positions[windows] - starts[offsets_to_segment_ids(run_offsets)]
    ).astype(np.min_scalar_type(length))
    doc_ids = pc.fill_null(
        documents["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max
    ).to_numpy()
    runs = {
        "route": mix64(anchors.hashes[run_anchors] + run_salts.astype(np.uint64)).view(
            np.int64
        ),
        "doc_id": doc_ids[np.searchsorted(doc_offsets, starts, "right") - 1],
        "shard": np.full(len(starts), shard, np.int32),
        "start": starts,
        "text": pack_column(
            data[spread(starts, stops)], lengths_to_offsets(stops - starts)
        ),
        "offsets": pack_column(window_offsets, run_offsets),
    }
    return pa.concat_tables([pa.table(runs), local_repeats], promote_options="default")


def _first_occurrences(
    text: np.ndarray, is_window: np.ndarray, length: int
) -> np.ndarray:
    """Return the first start offset of each distinct window, with the windows in lexicographic order."""
    suffixes = suffix_array(text, length)
    prefix_ids = np.cumsum(compute_lcp_array(text, suffixes, length) < length)
    window_ranks = np.flatnonzero(is_window[suffixes])
    return np.minimum.reduceat(
        suffixes[window_ranks], np.flatnonzero(is_run_start(prefix_ids[window_ranks]))
    )


def _merge_across_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.Table]:
    """Yield the repeats found in runs sorted by route, then by position in the corpus.

    An exact duplicate of an earlier run is emitted in full immediately rather than buffered, so a
    passage present in every shard uses no more memory than one present in two.
    """
    pending = []
    for batch in batches:
        rows = pa.table(batch)
        yield rows.filter(rows["text"].is_null()).select(["shard", "starts", "stops"])
        runs = pa.concat_tables([*pending, rows.filter(rows["text"].is_valid())])
        is_duplicate = _is_duplicate_run(runs)
        yield _find_repeats_in_runs(runs.filter(is_duplicate), length, are_copies=True)
        runs = runs.filter(~is_duplicate).combine_chunks()
        last_route_start = np.flatnonzero(is_run_start(runs["route"].to_numpy())).max(
            initial=0
        )
        yield _find_repeats_in_runs(runs[:last_route_start], length)
        pending = [runs[last_route_start:]]
    for runs in pending:
        yield _find_repeats_in_runs(runs, length)


def _is_duplicate_run(runs: pa.Table) -> np.ndarray:
    headers = np.column_stack(
        [runs["route"].to_numpy(), pc.binary_length(runs["text"]).to_numpy()]
    )
    key_parts = [
        pack_column(headers.ravel(), 2 * np.arange(len(runs) + 1)),
        runs["text"],
        runs["offsets"],
    ]
    key_ids = (
        pc.binary_join_element_wise(*key_parts, b"")
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    return ~is_run_start(np.maximum.accumulate(key_ids))


def _find_repeats_in_runs(
    runs: pa.Table, length: int, are_copies: bool = False
) -> pa.Table:
    """Merge the runs of complete routes and return the repeated spans. With `are_copies`, every window is a repeat."""
    text, text_offsets = unpack_column(runs["text"])
    window_offsets, run_offsets = unpack_column(
        runs["offsets"], np.min_scalar_type(length)
    )
    run_ids = offsets_to_segment_ids(run_offsets)
    if not are_copies:
        is_repeat = _merge_runs(
            text,
            text_offsets[run_ids] + window_offsets,
            run_ids,
            runs["route"].to_numpy(),
            length,
        )
        run_ids = run_ids[is_repeat]
        window_offsets = window_offsets[is_repeat]
    shards, order = stable_sort(runs["shard"].to_numpy()[run_ids])
    return _build_repeat_packets(
        shards, (runs["start"].to_numpy()[run_ids] + window_offsets)[order], length
    )


def _merge_runs(
    text: np.ndarray,
    positions: np.ndarray,
    run_ids: np.ndarray,
    routes: np.ndarray,
    length: int,
) -> np.ndarray:
    """Merge each route's sorted runs pairwise, and return a mask of windows that duplicate an earlier one.

    Each window is prefixed with the id of its pair of runs, so one binary search handles all pairs.
    """
    route_offsets = np.append(np.flatnonzero(is_run_start(routes)), len(routes))
    route_ids = offsets_to_segment_ids(route_offsets)[run_ids]
    first_run = route_offsets[route_ids]
    run_count = np.diff(route_offsets)[route_ids]
    run_rank = run_ids - first_run
    padded = np.concatenate([np.zeros(4, np.uint8), text, np.zeros(length, np.uint8)])
    substrings = np.ndarray(len(text), f"S{4 + length}", padded, strides=(1,))

    def build_merge_keys(windows: np.ndarray, width: int) -> np.ndarray:
        prefixed = substrings[positions[windows]]
        pair_ids = first_run[windows] + run_rank[windows] // (2 * width)
        prefixed.view([("pair", ">u4"), ("window", f"V{length}")])["pair"] = pair_ids
        return prefixed

    is_repeat, windows, width = (
        np.zeros(len(positions), bool),
        np.arange(len(positions)),
        1,
    )
    while len(windows := windows[run_count[windows] > width]):
        is_later = run_rank[windows] & width != 0
        earlier = windows[~is_later]
        later = windows[is_later]
        earlier_keys = build_merge_keys(earlier, width)
        later_keys = build_merge_keys(later, width)
        insert_at = np.searchsorted(earlier_keys, later_keys)
        is_repeat[later] = is_match = (
            earlier_keys[np.minimum(insert_at, len(earlier) - 1)] == later_keys
        )
        windows, width = (
            np.insert(earlier, insert_at[~is_match], later[~is_match]),
            2 * width,
        )
    return is_repeat


def _build_repeat_packets(
    shards: np.ndarray, starts: np.ndarray, length: int
) -> pa.Table:
    """Return the byte spans covered by the windows, one row per shard. `shards` must be sorted.

    Overlapping windows are merged into one span. Adjacent ones are not, as they may be in different documents.
    """
    is_shard_start = is_run_start(shards)
    stride = int(starts.max(initial=0)) + length
    global_starts = (np.cumsum(is_shard_start) - 1) * stride + starts
    shard_indices, first_bytes, last_bytes = merge_spans(
        global_starts,
        global_starts + length - 1,
        np.arange(is_shard_start.sum() + 1) * stride,
    )
    packets = to_packets(
        shards[is_shard_start][shard_indices],
        0,
        starts=first_bytes % stride,
        stops=last_bytes % stride + 1,
    )
    return packets.drop_columns("key_range")


def _remove_repeated_spans(documents: pa.Table, repeats: pa.Table) -> list[pa.Array]:
    data, doc_offsets = unpack_column(documents["text"])
    starts, stops = (
        unpack_column(repeats[name], np.int64)[0] for name in ("starts", "stops")
    )
    doc_indices, starts, stops = merge_spans(starts, stops, doc_offsets)
    removed_counts = np.bincount(doc_indices, stops - starts, len(documents)).astype(
        np.int64
    )
    remaining_bytes = np.concatenate(
        [data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])]
    )
    return [
        pa.array(np.diff(doc_offsets)),
        pa.array(removed_counts),
        build_struct_lists(
            len(documents),
            doc_indices,
            start=starts - doc_offsets[doc_indices],
            end=stops - doc_offsets[doc_indices],
        ),
        pack_column(remaining_bytes, doc_offsets - lengths_to_offsets(removed_counts)),
    ]
