"""Exact top-k inner product search using distributed histogram selection.

Queries are broadcast one block at a time, so the candidates are never shuffled. In each pass, tasks
score their candidates against the block and emit only a histogram per query. The merged histograms
narrow down each query's k-th highest score until it is known exactly, and a final pass filters by
that cutoff. The full score matrix is never shuffled, sorted or materialized.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.llm.batches import iter_query_blocks
from waypost.operators.extremes import top_n_per_key
from waypost.storage.scratch import new_scratch_path

_SCORE_LIMIT = 2**61
_BIN_BITS = 9
_NUM_BINS = 2**_BIN_BITS
_TILE_QUERIES, _TILE_CANDIDATES = 256, 4_096
_HIT_SCHEMA = "query int, query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or a null or non-finite component."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double") * scale
        return F.floor(
            F.greatest(
                F.least(value, F.lit(float(_SCORE_LIMIT))), F.lit(-float(_SCORE_LIMIT))
            )
        )

    return F.when(
        F.forall(vector, lambda component: F.abs(component) < math.inf),
        F.transform(vector, quantize_component),
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_bytes: int = 64 * 2**20
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to `k` candidates per query, ranked by highest inner product.

    `queries` has `query_id` and `vector`, and `candidates` has `vec_id` and `vector`. Ids are integers
    and vectors are integer arrays; other columns are ignored. Ties go to the smaller `vec_id`, and a
    candidate with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Queries are
    deduplicated, while duplicate candidates are ranked separately. Scores are exact within +/-2**61
    and clamped to that range. `block_bytes` limits the size of a query block, including its histograms.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    candidates = _filter_valid_vectors(candidates, "vec_id")
    output_path = new_scratch_path(spark, "neighbours")
    squared_norm_sql = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    max_norm = candidates.selectExpr(
        f"sqrt(coalesce(max({squared_norm_sql}), 0))"
    ).first()[0]
    for block in iter_query_blocks(
        _filter_valid_vectors(queries, "query_id"),
        f"8 * (size(vector) + {_NUM_BINS})",
        block_bytes,
    ):
        vectors = _to_matrix(block["vector"].combine_chunks())
        # By the Cauchy-Schwarz inequality, this bounds every score and all of its partial sums.
        score_bound = math.ceil(
            1.000001
            * max_norm
            * np.linalg.norm(vectors.astype(float), axis=1).max(initial=0)
        )
        query_broadcast = spark.sparkContext.broadcast(
            (block["id"].to_numpy(), vectors, score_bound)
        )
        cutoff = _find_cutoffs(
            candidates, query_broadcast, len(block), k, min(score_bound, _SCORE_LIMIT)
        )
        ranked = top_n_per_key(
            _filter_by_cutoff(candidates, query_broadcast, cutoff),
            ["query"],
            "score DESC, vec_id",
            k,
        )
        ranked = ranked.select("query_id", "rank", "vec_id", "score")
        ranked.write.parquet(output_path, "append")
        query_broadcast.destroy()
    return spark.read.schema(ranked.schema).parquet(output_path)


class _Cutoff(NamedTuple):
    """Per-query lower bound of the range containing the k-th score, and the number of results needed from that range."""

    low: np.ndarray
    wanted: np.ndarray


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_tiles(
    batches: Iterable[pa.RecordBatch], query_broadcast: Broadcast
) -> Iterator[tuple]:
    """Yield (query slice, ascending candidate ids, scores) per tile. Self-matches score below any valid score."""
    query_ids, queries, score_bound = query_broadcast.value
    for batch in batches:
        for candidate_start in range(0, len(batch), _TILE_CANDIDATES):
            tile = batch.slice(candidate_start, _TILE_CANDIDATES).sort_by("id")
            candidate_ids = tile["id"].to_numpy()
            candidates = _to_matrix(tile["vector"])
            num_dims = min(queries.shape[1], candidates.shape[1])
            for query_start in range(0, len(queries), _TILE_QUERIES):
                query_slice = slice(query_start, query_start + _TILE_QUERIES)
                scores = _inner_products(
                    queries[query_slice, :num_dims],
                    candidates[:, :num_dims],
                    score_bound,
                )
                scores[query_ids[query_slice, None] == candidate_ids] = (
                    -_SCORE_LIMIT - 1
                )
                yield query_slice, candidate_ids, scores


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray, score_bound: int
) -> np.ndarray:
    """Compute pairwise inner products. Floating point is much faster, and is exact while all sums fit in 53 bits."""
    float_scores = queries.astype(float) @ candidates.astype(float).T
    if score_bound < 2**53:
        return float_scores.astype(np.int64)
    int_scores = np.clip(queries @ candidates.T, -_SCORE_LIMIT, _SCORE_LIMIT)
    return np.where(
        np.abs(float_scores) < 2 * _SCORE_LIMIT,
        int_scores,
        np.sign(float_scores).astype(np.int64) * _SCORE_LIMIT,
    )


def _find_cutoffs(
    candidates: DataFrame,
    query_broadcast: Broadcast,
    query_count: int,
    k: int,
    score_bound: int,
) -> _Cutoff:
    """Find each query's k-th highest score by iteratively narrowing the range from +/-`score_bound`."""
    cutoff = _Cutoff(np.full(query_count, -score_bound), np.full(query_count, k))
    for shift in reversed(range(0, max((2 * score_bound).bit_length(), 1), _BIN_BITS)):
        counts = _compute_histograms(candidates, query_broadcast, cutoff, shift)
        cumulative_counts = _reverse_cumsum(counts)
        needed = np.minimum(cutoff.wanted, cumulative_counts[:, 0])
        cutoff_bin = np.where(
            needed > 0, (cumulative_counts >= needed[:, None]).sum(axis=1) - 1, 0
        )
        count_above = (cumulative_counts - counts)[np.arange(query_count), cutoff_bin]
        cutoff = _Cutoff(cutoff.low + (cutoff_bin << shift), needed - count_above)
    return cutoff


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]


def _compute_histograms(
    candidates: DataFrame, query_broadcast: Broadcast, cutoff: _Cutoff, shift: int
) -> np.ndarray:
    """Return a score histogram per query with bin width 2**shift. Counts below the cutoff bin may be incomplete."""

    def count_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(cutoff.low), _NUM_BINS), np.int64)
        for query_slice, _, scores in _score_tiles(batches, query_broadcast):
            # Out-of-range scores go into an underflow or overflow bin.
            bin_indices = np.clip(
                (scores - cutoff.low[query_slice, None]) >> shift, -1, _NUM_BINS
            )
            bin_indices += 1 + (_NUM_BINS + 2) * np.arange(len(scores))[:, None]
            tile_counts = np.bincount(
                bin_indices.ravel(), minlength=len(scores) * (_NUM_BINS + 2)
            )
            counts[query_slice] += tile_counts.reshape(len(scores), -1)[:, 1:-1]
        # Skip a bin if this task alone has enough scores above it, since it cannot contain the cutoff.
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (_reverse_cumsum(counts) - counts < cutoff.wanted[:, None])
        )
        yield pa.record_batch(
            [query_idx * _NUM_BINS + bin_idx, counts[query_idx, bin_idx]],
            ["cell", "scores"],
        )

    bin_counts = (
        candidates.mapInArrow(count_scores, "cell bigint, scores bigint")
        .groupBy("cell")
        .sum("scores")
        .toArrow()
    )
    histograms = np.zeros(len(cutoff.low) * _NUM_BINS, np.int64)
    histograms[bin_counts[0].to_numpy()] = bin_counts[1].to_numpy()
    return histograms.reshape(-1, _NUM_BINS)


def _filter_by_cutoff(
    candidates: DataFrame, query_broadcast: Broadcast, cutoff: _Cutoff
) -> DataFrame:
    """Return the candidates scoring above each query's cutoff, plus each tile's smallest ids tied at the cutoff."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_slice, candidate_ids, scores in _score_tiles(
            batches, query_broadcast
        ):
            ties = scores == cutoff.low[query_slice, None]
            ties &= (
                np.cumsum(ties, axis=1, dtype=np.int32)
                <= cutoff.wanted[query_slice, None]
            )
            row_idx, col_idx = np.nonzero(
                ties | (scores > cutoff.low[query_slice, None])
            )
            query_idx = (query_slice.start + row_idx).astype(np.int32)
            columns = [
                query_idx,
                query_broadcast.value[0][query_idx],
                candidate_ids[col_idx],
                scores[row_idx, col_idx],
            ]
            yield pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

    return candidates.mapInArrow(filter_partition, _HIT_SCHEMA)
