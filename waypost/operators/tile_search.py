"""Nearest-neighbour search within a single task. Points are the columns of a 3 x n array."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waypost.functions.geo import EARTH_RADIUS_KM
from waypost.operators.grid import AXES, TOLERANCE_KM

# Distance matrices up to this size fit in the CPU cache and are computed by brute force.
_MAX_BRUTE_FORCE_PAIRS = 32_768


@dataclass(frozen=True)
class RankingSpec:
    """Parameters for selecting each query's `count` nearest targets.

    Targets up to `margin_km` beyond the `count`-th nearest are candidates. They are ranked by distance
    rounded to `step_km`, then by `id`. Set `skip_own_id` to exclude self-matches.
    """

    count: int
    margin_km: float
    step_km: float
    skip_own_id: bool = False


def rank_tile(queries: pa.Table, targets: pa.Table, ranking: RankingSpec) -> pa.Table:
    """Pair each query (`_left` columns) with its nearest targets (`_right` columns) and add their `rank`."""
    targets = targets.sort_by("id_right")
    query_points = np.stack([queries[f"{axis}_left"].to_numpy() for axis in AXES])
    target_points = np.stack([targets[f"{axis}_right"].to_numpy() for axis in AXES])
    candidates = _generate_candidates(
        query_points,
        target_points,
        ranking.count + ranking.skip_own_id,
        ranking.margin_km,
    )
    query_idx, target_idx, chords = map(np.concatenate, zip(*candidates))
    distances = (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_KM), 1))
    )
    order = np.lexsort(
        (target_idx, np.floor(distances / ranking.step_km + 0.5), query_idx)
    )
    query_idx = query_idx[order]
    target_idx = target_idx[order]
    if ranking.skip_own_id:
        is_not_self = (
            queries["id_left"].to_numpy()[query_idx]
            != targets["id_right"].to_numpy()[target_idx]
        )
        query_idx = query_idx[is_not_self]
        target_idx = target_idx[is_not_self]
    ranks = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
    in_top_k = ranks <= ranking.count
    columns = [
        *queries.take(query_idx[in_top_k]).columns,
        *targets.take(target_idx[in_top_k]).columns,
        ranks[in_top_k].astype(np.int32),
    ]
    return pa.table(columns, [*queries.column_names, *targets.column_names, "rank"])


def _generate_candidates(
    query_points: np.ndarray, target_points: np.ndarray, k: int, margin_km: float
) -> Iterator[tuple]:
    """Yield batches of query indices, target indices and chord lengths.

    Queries are bisected along their widest axis, pruning distant targets at each step, until a batch
    is small enough for brute force.
    """
    kth = min(k, target_points.shape[1]) - 1
    stack = [(np.arange(query_points.shape[1]), np.arange(target_points.shape[1]))]
    while stack:
        query_idx, target_idx = stack.pop()
        if not len(query_idx):
            yield query_idx, query_idx, np.empty(0)
            continue
        queries = query_points.take(query_idx, axis=1)
        targets = target_points.take(target_idx, axis=1)
        low = queries.min(axis=1, keepdims=True)
        high = queries.max(axis=1, keepdims=True)
        search_radius = (
            np.partition(_vector_norms(targets - (low + high) / 2), kth)[kth]
            + _vector_norms(high - low) / 2
        )
        target_idx = target_idx[
            _vector_norms(targets - targets.clip(low, high))
            <= search_radius + margin_km + TOLERANCE_KM
        ]
        if (
            len(query_idx) > 1
            and len(query_idx) * len(target_idx) > _MAX_BRUTE_FORCE_PAIRS
        ):
            mid = len(query_idx) // 2
            query_idx = query_idx[np.argpartition(queries[np.argmax(high - low)], mid)]
            stack += [(query_idx[:mid], target_idx), (query_idx[mid:], target_idx)]
        else:
            chords = _vector_norms(
                queries[:, :, None] - target_points.take(target_idx, axis=1)[:, None, :]
            )
            rows, columns = np.nonzero(
                chords <= np.partition(chords, kth)[:, kth, None] + margin_km
            )
            yield query_idx[rows], target_idx[columns], chords[rows, columns]


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))
