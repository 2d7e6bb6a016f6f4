"""Partition a corpus into task-sized shards and exchange per-key data between them as packets.

A packet is a row of packed arrays. Each shard sends its distinct keys once to the task that owns
their hash range, and the results are sent back to the shard. Even a hot key shared by a third of
all documents therefore costs only one entry per shard. Texts are shuffled at most once: every pass
over the shards in the same plan reuses the same shuffle files.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm import batches
from waypost.llm.arrays import is_run_start, pack_column, stable_sort, unpack_column
from waypost.operators.joins import broadcast_if_small
from waypost.session import get_shuffle_partitions
from waypost.storage.scratch import materialize, materialize_with_count

COUNT_PACKET_SCHEMA = "shard int, key_range int, keys binary, counts binary"

_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES = 4 * 2**20


def shard_count(docs: DataFrame, shard_bytes: int) -> int:
    """Return the number of shards needed for about `shard_bytes` of text each, at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(_row_bytes())).first()[0] or 0
    return max(
        math.ceil(total_bytes / shard_bytes), get_shuffle_partitions(docs.sparkSession)
    )


@dataclass(frozen=True)
class DocumentShards:
    """Documents hash-partitioned by id and text, so duplicates and sources are evenly distributed.

    Every pass sees a shard's documents in the same order: by `doc_id` with nulls last, then by row
    hash. Shard ids increase with the hash, so (doc_id, shard, position in shard) orders the corpus.

    Rows with the same id and text have the same hash. If their duplicates exceed the shard size, one
    row stays in its shard and the rest are spread over overflow shards, numbered after the regular ones.
    """

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> "DocumentShards":
        row_hash = F.xxhash64("doc_id", "text").alias("row_hash")
        row_size = _row_bytes()
        sizes = docs.groupBy(row_hash).agg(
            F.sum(row_size).alias("bytes"),
            (F.sum(row_size) - F.max(row_size)).alias("repeated"),
        )
        is_hot_key = F.col("repeated") > shard_bytes
        totals = sizes.agg(
            F.sum("bytes"), F.sum(F.when(is_hot_key, F.col("repeated")))
        ).first()
        total_bytes, overflow_bytes = (value or 0 for value in totals)
        num_shards = max(
            math.ceil((total_bytes - overflow_bytes) / shard_bytes),
            get_shuffle_partitions(docs.sparkSession),
        )
        num_overflow_shards = math.ceil(overflow_bytes / shard_bytes)

        shard = F.shiftright(
            (F.shiftright("row_hash", 32) + 2**31) * num_shards, 32
        ).cast("int")
        rows = docs.select(row_hash, F.struct("*").alias("document")).withColumn(
            "shard", shard
        )
        if num_overflow_shards:
            rows, duplicates = split_hot_key_duplicates(
                rows, sizes.filter(is_hot_key), "row_hash"
            )
            overflow_shard = (
                num_shards + F.pmod(F.xxhash64("number"), num_overflow_shards)
            ).cast("int")
            rows = rows.unionByName(
                duplicates.withColumn("shard", overflow_shard).drop("number")
            )
        return cls(rows, num_shards + num_overflow_shards)

    def digested(
        self, digest_fn: Callable[[pa.RecordBatch], pa.Array]
    ) -> "DocumentShards":
        """Return the same shards with each document reduced to `doc_id` and a binary `digest` before the shuffle."""
        texts = self.rows.select(
            "shard", "row_hash", "document.doc_id", "document.text"
        )
        rows = _annotate_in_place(
            texts, lambda documents: [digest_fn(documents)], "text binary"
        )
        return replace(
            self,
            rows=rows.selectExpr(
                "row_hash", "struct(doc_id, text AS digest) AS document", "shard"
            ),
        )

    def scan(
        self, shard_fn: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `shard_fn(shard, documents)` to each shard and return the combined rows."""

        def process_shard(key: tuple, rows: pa.Table) -> pa.Table:
            return shard_fn(key[0].as_py(), _to_sorted_documents(rows))

        return self.rows.groupBy("shard").applyInArrow(process_shard, schema)

    def meet(
        self,
        packets: DataFrame,
        shard_fn: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        """Cogroup documents and packets by shard, and apply `shard_fn(shard, documents, shard_packets)` to each."""

        def process_shard(
            key: tuple, rows: pa.Table, shard_packets: pa.Table
        ) -> pa.Table:
            return shard_fn(key[0].as_py(), _to_sorted_documents(rows), shard_packets)

        return (
            self.rows.groupBy("shard")
            .cogroup(packets.groupBy("shard"))
            .applyInArrow(process_shard, schema)
        )

    def annotate(
        self,
        packets: DataFrame,
        annotator: Callable[[pa.Table | pa.RecordBatch, pa.Table], Sequence[pa.Array]],
        added_schema: str,
        in_place: bool = False,
    ) -> DataFrame:
        """Add the columns in the DDL string `added_schema`, computed by `annotator(documents, packets)`.

        With `in_place`, all packets are broadcast and the documents are not shuffled. Use it only when
        the packets have a bounded size and `annotator` accepts any subset of documents in any order.
        """
        if in_place:
            broadcast_packets = packets.sparkSession.sparkContext.broadcast(
                packets.toArrow()
            )
            return _annotate_in_place(
                self.rows.select("document.*"),
                lambda batch: annotator(batch, broadcast_packets.value),
                added_schema,
            )
        schema, passthrough_columns = batches.extend_schema(
            self.rows.schema["document"].dataType, added_schema
        )

        def annotate_shard(
            _: int, documents: pa.Table, shard_packets: pa.Table
        ) -> pa.Table:
            return pa.table(
                [
                    *documents.select(passthrough_columns).columns,
                    *annotator(documents, shard_packets),
                ],
                schema.names,
            )

        return self.meet(packets, annotate_shard, schema)


def split_hot_key_duplicates(
    df: DataFrame, hot_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with one row left per `key` in `hot_keys`, and the removed duplicates, each with a unique `number`."""
    hot_keys = broadcast_if_small(
        *materialize_with_count(hot_keys.select(key), "crowds")
    )
    # Identical rows differ only by position. Materialize the generated ids so they are stable across task retries.
    numbered = df.join(hot_keys, key, "left_semi").withColumn(
        "number", F.monotonically_increasing_id()
    )
    numbered = materialize(numbered, "repeated-rows")
    first_ids = (
        numbered.groupBy(key).agg(F.min("number").alias("number")).select("number")
    )
    deduplicated = numbered.join(first_ids, "number", "left_semi").drop("number")
    return df.join(hot_keys, key, "left_anti").unionByName(deduplicated), numbered.join(
        first_ids, "number", "left_anti"
    )


def to_packets(shard, key_range, **columns: np.ndarray) -> pa.Table:
    """Pack consecutive entries with the same `shard` and `key_range` into one row. Either may be a scalar."""
    size = len(next(iter(columns.values())))
    shard = np.broadcast_to(shard, size)
    key_range = np.broadcast_to(key_range, size)
    run_starts = np.flatnonzero(is_run_start(shard, key_range))
    routing_columns = {
        "shard": shard[run_starts].astype(np.int32),
        "key_range": key_range[run_starts].astype(np.int32),
    }
    return pa.table(
        routing_columns
        | {
            name: pack_column(values, np.append(run_starts, size))
            for name, values in columns.items()
        }
    )


def repeat_per_entry(packets: pa.Table, column: str, offsets: np.ndarray) -> np.ndarray:
    """Repeat each packet's `shard` or `key_range` value once per entry."""
    return np.repeat(packets[column].to_numpy(), np.diff(offsets))


@dataclass(frozen=True)
class GlobalHashCounter:
    """Counts 64-bit hashes across the corpus and returns the totals to the shards that contain them.

    Only a hash's range and low 32 bits are shuffled. Hashes that collide on both are counted together,
    so counts may be overestimated but never underestimated. Every shard gets the same count for a hash.
    """

    ranges: int

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the truncated keys used to count the hashes."""
        return ((hashes >> 32) * self.ranges >> 32 << 32) | (hashes & 0xFFFFFFFF)

    def ask(self, shard: int, hashes: np.ndarray) -> pa.Table:
        """Build request packets with a shard's local hash counts."""
        keys, counts = np.unique(self.keys_of(hashes), return_counts=True)
        return to_packets(
            shard,
            keys >> 32,
            keys=keys.astype(np.uint32),
            counts=counts.astype(np.uint32),
        )

    @staticmethod
    def answer(asked: DataFrame) -> DataFrame:
        """Build response packets with the global counts of each shard's keys, omitting keys that occur only once."""
        return asked.groupBy("key_range").applyInArrow(
            _aggregate_counts, COUNT_PACKET_SCHEMA
        )

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the global count of each of a shard's hashes in its response packets."""
        low_bits, offsets = unpack_column(responses["keys"], np.uint32)
        duplicate_keys = (
            repeat_per_entry(responses, "key_range", offsets).astype(np.uint64) << 32
            | low_bits
        )
        indices = pc.fill_null(
            pc.index_in(pa.array(self.keys_of(hashes)), pa.array(duplicate_keys)),
            len(duplicate_keys),
        )
        return np.append(unpack_column(responses["counts"], np.uint32)[0], 1)[
            indices.to_numpy()
        ]


def _row_bytes() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_OVERHEAD_BYTES
    )


def _annotate_in_place(
    df: DataFrame, annotator: batches.BatchAnnotator, added_schema: str
) -> DataFrame:
    # An all-null column may be NullType, which has no length to size batches by.
    typed_df = df.withColumn("text", F.col("text").cast("string"))
    return batches.annotate(
        typed_df, added_schema, lambda: annotator, "text", _BATCH_BYTES
    )


def _aggregate_counts(key: tuple, asked: pa.Table) -> pa.Table:
    keys, offsets = unpack_column(asked["keys"], np.uint32)
    sorted_keys, order = stable_sort(keys)
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    sums = np.add.reduceat(
        unpack_column(asked["counts"], np.uint32)[0][order], run_starts, dtype=np.int64
    )
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, 2**32 - 1), np.diff(run_starts, append=len(keys))
    )
    duplicate_indices = np.flatnonzero(totals > 1)
    shards = repeat_per_entry(asked, "shard", offsets)[duplicate_indices]
    return to_packets(
        shards,
        key[0].as_py(),
        keys=keys[duplicate_indices],
        counts=totals[duplicate_indices],
    )


def _to_sorted_documents(rows: pa.Table) -> pa.Table:
    documents = pa.Table.from_struct_array(rows["document"])
    sort_keys = pa.table({"doc_id": documents["doc_id"], "row_hash": rows["row_hash"]})
    return documents.take(
        pc.sort_indices(sort_keys, [("doc_id", "ascending"), ("row_hash", "ascending")])
    )
