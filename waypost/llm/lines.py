"""Remove boilerplate lines that occur in many documents.

The line index stores neither text nor keys. Each index shard is a minimal perfect hash over the
distinct line hashes in one hash range, with a fingerprint and a document count per slot: about six
bytes per distinct line. Each document shard probes these arrays with its distinct hashes, so lines
are never joined, the index is never collected or broadcast, and even a line that occurs in a third
of the corpus costs only one probe per shard.

Lines are hashed map-side, so counting shuffles no text. If there are at most `BROADCAST_ROWS`
frequent hashes (16 bytes each), they are broadcast. Otherwise nothing is broadcast, and each text
is shuffled once to co-locate it with the probe responses for its shard.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from waypost.llm.arrays import RankedBits, is_run_start, unpack_column
from waypost.llm.perfect_hash import PerfectHash
from waypost.llm.shards import DocumentShards, repeat_per_entry, to_packets
from waypost.settings import BROADCAST_ROWS
from waypost.storage.scratch import materialize_measured

SHARD_BYTES = 8 * 2**20

_HASH_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8")])
_PROBE_SCHEMA = "shard int, key_range int, hashes binary, counts binary"
_RESPONSE_SCHEMA = "shard int, key_range int, hashes binary"
_INDEX_SCHEMA = "key_range int, ranges int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary"
_ANNOTATION_SCHEMA = "text string, n_lines bigint, n_dropped bigint"

# Sentinel shard id for the responses that list each frequent line hash once, regardless of which shards probed it.
_ALL_SHARDS = -1


def build_line_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build an index of each line's document frequency. It can be saved and applied to other documents."""
    shards = DocumentShards.of(docs, shard_bytes)
    num_ranges = shards.count
    probes = _build_probes(shards, num_ranges).groupBy("key_range")
    return probes.applyInArrow(
        lambda key, requests: _build_index_shard(num_ranges, key, requests),
        _INDEX_SCHEMA,
    )


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    index: DataFrame | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove lines found in at least `min_documents` documents from `text`, and add `n_lines` and `n_dropped`.

    Texts are split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing
    A to Z, then compared by 128-bit hash. Lines with fewer than `min_length` code points after trimming
    are always kept. Document frequencies come from `index` if provided, and from `docs` otherwise.

    A null or empty text counts as one empty line and is left unchanged. If all lines are removed, the
    text becomes an empty string. Every row counts as a document, even if its id is null or duplicated.
    """
    shards = DocumentShards.of(docs, shard_bytes)
    num_ranges = (
        shards.count
        if index is None
        else index.selectExpr("coalesce(max(ranges), 1)").first()[0]
    )
    probes = _build_probes(shards, num_ranges).groupBy("key_range")

    def probe_index(key: tuple, requests: pa.Table, index_rows: pa.Table) -> pa.Table:
        hashes, offsets = unpack_column(requests["hashes"], _HASH_DTYPE)
        is_frequent = _look_up_counts(index_rows, hashes) >= min_documents
        shard_packets = to_packets(
            repeat_per_entry(requests, "shard", offsets)[is_frequent],
            key[0].as_py(),
            hashes=hashes[is_frequent],
        )
        broadcast_packets = to_packets(
            _ALL_SHARDS, key[0].as_py(), hashes=np.unique(hashes[is_frequent])
        )
        return pa.concat_tables([shard_packets, broadcast_packets])

    if index is None:
        # The task that builds an index shard already has all of its probes, so it also performs the lookups.
        responses = probes.applyInArrow(
            lambda key, requests: probe_index(
                key, requests, _build_index_shard(num_ranges, key, requests)
            ),
            _RESPONSE_SCHEMA,
        )
    else:
        responses = probes.cogroup(index.groupBy("key_range")).applyInArrow(
            probe_index, _RESPONSE_SCHEMA
        )
    broadcast_filter = f"shard = {_ALL_SHARDS}"
    responses, metrics = materialize_measured(
        responses, "answers", size=f"sum(if({broadcast_filter}, length(hashes), 0))"
    )
    can_broadcast = (metrics["size"] or 0) // _HASH_DTYPE.itemsize <= BROADCAST_ROWS.of(
        docs.sparkSession
    )
    responses = responses.filter(
        broadcast_filter if can_broadcast else f"NOT {broadcast_filter}"
    )
    return shards.annotate(
        responses,
        partial(_drop_lines, min_length),
        _ANNOTATION_SCHEMA,
        in_place=can_broadcast,
    )


def _split_lines(documents: pa.Table | pa.RecordBatch) -> list[list[bytes]]:
    return [
        (text or b"").split(b"\n")
        for text in documents["text"].cast(pa.large_binary()).to_pylist()
    ]


def _hash_line(line: bytes) -> bytes:
    return xxhash.xxh3_128_digest(line.strip().lower())


def _distinct_hashes(documents: pa.RecordBatch) -> pa.Array:
    return pa.array(
        [b"".join(set(map(_hash_line, lines))) for lines in _split_lines(documents)],
        pa.binary(),
    )


def _sum_counts_by_hash(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the total count for each."""
    order = np.lexsort([hashes["low"], hashes["high"]])
    hashes = hashes[order]
    run_starts = np.flatnonzero(is_run_start(hashes["high"], hashes["low"]))
    return hashes[run_starts], np.add.reduceat(
        counts[order], run_starts, dtype=np.int64
    )


def _build_probes(shards: DocumentShards, num_ranges: int) -> DataFrame:
    """Return each shard's distinct line hashes and their local document counts, bucketed by hash range."""

    def build_shard_probes(shard: int, documents: pa.Table) -> pa.Table:
        all_hashes, _ = unpack_column(documents["digest"], _HASH_DTYPE)
        hashes, counts = _sum_counts_by_hash(
            all_hashes, np.ones(len(all_hashes), np.uint32)
        )
        return to_packets(
            shard,
            (hashes["high"] >> 32) * num_ranges >> 32,
            hashes=hashes,
            counts=counts.astype(np.uint32),
        )

    return shards.digested(_distinct_hashes).scan(build_shard_probes, _PROBE_SCHEMA)


def _build_index_shard(num_ranges: int, key: tuple, requests: pa.Table) -> pa.Table:
    """Build the index shard for one hash range from all probes in that range."""
    hashes, counts = _sum_counts_by_hash(
        unpack_column(requests["hashes"], _HASH_DTYPE)[0],
        unpack_column(requests["counts"], np.uint32)[0],
    )
    perfect_hash = PerfectHash.build(hashes["high"], hashes["low"])
    slot_order = np.argsort(perfect_hash.slots(hashes["high"], hashes["low"]))
    return pa.table(
        {
            "key_range": pa.array([key[0].as_py()], pa.int32()),
            "ranges": pa.array([num_ranges], pa.int32()),
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits.words.tobytes()],
            "fingerprints": [hashes["high"][slot_order].astype(np.uint32).tobytes()],
            "counts": [
                counts[slot_order].astype(np.min_scalar_type(counts.max())).tobytes()
            ],
        }
    )


def _look_up_counts(index_rows: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """Look up each hash's count in its index shard, returning 0 if it has no slot or the fingerprint differs."""
    if not len(index_rows):
        return np.zeros(len(hashes), np.int64)
    (index_shard,) = index_rows.to_pylist()
    perfect_hash = PerfectHash(
        index_shard["level_sizes"],
        RankedBits(np.frombuffer(index_shard["bits"], "<u8")),
    )
    fingerprints = np.frombuffer(index_shard["fingerprints"], np.uint32)
    counts = np.frombuffer(
        index_shard["counts"], f"<u{len(index_shard['counts']) // len(fingerprints)}"
    )
    slots = perfect_hash.slots(hashes["high"], hashes["low"])
    is_match = (slots >= 0) & (fingerprints[slots] == hashes["high"].astype(np.uint32))
    return np.where(is_match, counts[slots].astype(np.int64), 0)


def _drop_lines(
    min_length: int, documents: pa.Table | pa.RecordBatch, answers: pa.Table
) -> list[pa.Array]:
    frequent_hashes = set(
        unpack_column(answers["hashes"], f"V{_HASH_DTYPE.itemsize}")[0].tolist()
    )

    def should_keep(line: bytes) -> bool:
        return (
            _hash_line(line) not in frequent_hashes
            or len(line.strip().decode(errors="replace")) < min_length
        )

    texts, line_counts, dropped_counts = [], [], []
    for lines, is_null in zip(
        _split_lines(documents), documents["text"].is_null().to_pylist()
    ):
        retained_lines = list(filter(should_keep, lines))
        texts.append(None if is_null else b"\n".join(retained_lines))
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(retained_lines))
    return [
        pa.array(texts, pa.binary()).view(pa.string()),
        pa.array(line_counts),
        pa.array(dropped_counts),
    ]
