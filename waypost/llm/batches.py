"""Helpers for processing DataFrames in Python as size-bounded Arrow batches."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.llm.arrays import lengths_to_offsets, is_run_start
from waypost.storage.scratch import materialize_measured

BatchAnnotator = Callable[[pa.RecordBatch], Sequence[pa.Array]]


def extend_schema(schema: StructType, added_ddl: str) -> tuple[StructType, list[int]]:
    """Append the `added_ddl` fields, replacing same-named ones. Return the schema and the retained field indices."""
    added_schema = StructType.fromDDL(added_ddl)
    retained_indices = [
        index
        for index, name in enumerate(schema.names)
        if name.lower() not in added_schema.names
    ]
    return (
        StructType([schema[index] for index in retained_indices] + added_schema.fields),
        retained_indices,
    )


def annotate(
    df: DataFrame,
    added_ddl: str,
    make_annotator: Callable[[], BatchAnnotator],
    size_col: str,
    chunk_size: int,
) -> DataFrame:
    """Append the columns declared in `added_ddl` to every row, without a shuffle.

    Each non-empty task calls `make_annotator` once. The annotator computes the new columns for
    chunks of roughly `chunk_size` bytes or elements of the `size_col` column.
    """
    schema, retained_indices = extend_schema(df.schema, added_ddl)

    def annotate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        annotator = None
        for batch in batches:
            annotator = annotator or make_annotator()
            for chunk in _split_batch(
                pa.RecordBatch.from_struct_array(batch["row"]), size_col, chunk_size
            ):
                yield pa.record_batch(
                    [*chunk.select(retained_indices).columns, *annotator(chunk)],
                    schema.names,
                )

    return df.select(F.struct("*").alias("row")).mapInArrow(annotate_partition, schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by `key` so that no key is split across output tables."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.flatnonzero(is_run_start(keys))[-1])
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def iter_query_blocks(
    queries_df: DataFrame, size_expr: str, block_size: int
) -> Iterator[pa.Table]:
    """Collect the distinct query rows to the driver one block at a time. Empty input yields one empty block.

    The SQL expression `size_expr` is summed over all rows first. The rows are then hash-partitioned
    into enough blocks to keep each at roughly `block_size`.
    """
    materialized_df, metrics = materialize_measured(
        queries_df.distinct(), "queries", weight=f"coalesce(sum({size_expr}), 0)"
    )
    block_count = max(1, math.ceil(metrics["weight"] / block_size))
    for block_index in range(block_count):
        yield materialized_df.filter(
            F.pmod(F.xxhash64(*materialized_df.columns), block_count) == block_index
        ).toArrow()


def _split_batch(
    batch: pa.RecordBatch, size_col: str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(batch[size_col].type)
        else pc.binary_length
    )
    sizes = pc.fill_null(length_fn(batch[size_col]), 0).to_numpy()
    chunk_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // chunk_size)
    )
    for start, stop in pairwise([*chunk_starts, len(batch)]):
        yield batch.slice(start, stop - start)
