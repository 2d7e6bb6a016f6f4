"""Iterative graph algorithms on materialized tables of distinct edges (src, dst).

Each iteration is checkpointed to shared scratch storage, so losing an executor costs one iteration.
Incoming messages are combined before the shuffle, and the outgoing edges of hubs (high-degree
vertices) are split across tasks.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import aliased_exprs
from waypost.operators.extremes import mode_per_key
from waypost.operators.joins import balanced_join, broadcast_if_small, lookup_join
from waypost.operators.sets import find_shared_items
from waypost.session import get_shuffle_partitions
from waypost.settings import HUB_DEGREE, KEY_ROWS
from waypost.storage.folders import overwrite
from waypost.storage.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
    new_scratch_path,
)

_STEPS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


@contextmanager
def messenger(edges: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends messages (id, ...) along each edge from `id`, replacing `id` with the destination.

    The edges are partitioned once and cached for all iterations. A hub's edges are salted into shards,
    and its message is replicated to each shard. Results must be materialized before the context exits.
    """
    spark = edges.sparkSession
    shard_count = F.expr(f"int(ceil(count(*) / {KEY_ROWS.of(spark)})) AS shards")
    hubs, hub_count = materialize_with_count(
        edges.groupBy("src").agg(shard_count).filter("shards > 1"), "hubs"
    )
    join_keys = ["src", "shard"] if hub_count else ["src"]

    def with_shard(df: DataFrame, shard_sql: str) -> DataFrame:
        if not hub_count:
            return df
        with_count = df.join(broadcast_if_small(hubs, hub_count), "src", "left").fillna(
            1, "shards"
        )
        return with_count.selectExpr(*df.columns, f"{shard_sql} AS shard")

    sharded_edges = with_shard(edges, "int(pmod(xxhash64(dst), shards))").repartition(
        get_shuffle_partitions(spark), *join_keys
    )
    sharded_edges = sharded_edges.sortWithinPartitions(*join_keys).persist()

    def send(messages: DataFrame) -> DataFrame:
        outgoing = with_shard(
            messages.withColumnRenamed("id", "src"), "explode(sequence(0, shards - 1))"
        )
        return (
            sharded_edges.join(outgoing, join_keys)
            .drop(*join_keys)
            .withColumnRenamed("dst", "id")
        )

    try:
        yield send
    finally:
        sharded_edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for each vertex in the undirected `edges`. A component's id is one of its vertex ids.

    Each iteration contracts every vertex into the vertex with the lowest hash within two hops. A star
    collapses in one iteration and a long chain shrinks by a constant factor, so the iteration count is
    logarithmic in the number of vertices. Iteration stops when no edges remain.
    """
    mappings = []
    for step in itertools.count():
        symmetric = symmetrize_edges(edges)
        one_hop_min, row_count = _select_min_hash_candidates(
            symmetric.selectExpr("dst AS id", "explode(array(src, dst)) AS offer"), step
        )
        candidates = lookup_join(
            symmetric, one_hop_min.toDF("src", "offer"), ["src"], size=row_count
        )
        mapping, _ = _select_min_hash_candidates(
            candidates.selectExpr("dst AS id", "offer"), step
        )
        mappings.append((mapping, row_count))
        contracted = lookup_join(
            edges, mapping.toDF("src", "a"), ["src"], size=row_count
        )
        contracted = lookup_join(
            contracted, mapping.toDF("dst", "b"), ["dst"], size=row_count
        ).filter("a != b")
        edges = contracted.selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst"
        ).distinct()
        edges, edge_count = materialize_with_count(edges, "edges")
        if not edge_count:
            break
    components, row_count = mappings.pop()
    for mapping, _ in reversed(mappings):
        resolved = lookup_join(
            mapping,
            components.toDF("component", "merged_into"),
            ["component"],
            "left",
            row_count,
        )
        components = resolved.selectExpr(
            "id", "coalesce(merged_into, component) AS component"
        )
        row_count = None
    return components


def _select_min_hash_candidates(
    candidates: DataFrame, seed: int
) -> tuple[DataFrame, int]:
    """Select the `offer` with the lowest hash per id. Return the materialized (id, component) rows and their count."""
    min_hash_candidate = F.expr(f"min_by(offer, xxhash64({seed}, offer)) AS component")
    return materialize_with_count(
        candidates.groupBy("id").agg(min_hash_candidate), "mergers"
    )


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Run PageRank for exactly `num_iterations` from uniform scores and return (id, in_degree, score).

    Scores sum to 1. The score of dangling vertices (those with no outgoing edges) is redistributed evenly.
    """
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (id, is_source)")
    degrees = endpoints.groupBy("id").agg(
        *aliased_exprs(
            out_degree="count_if(is_source)", in_degree="count_if(NOT is_source)"
        )
    )
    vertices, vertex_count = materialize_with_count(degrees, "vertices")
    vertex_count = max(vertex_count, 1)
    scores = vertices.withColumn("score", F.lit(1 / vertex_count))
    checkpointer = IterationCheckpointer(edges.sparkSession, "scores")
    with messenger(edges) as send:
        for _ in range(num_iterations):
            messages = send(
                scores.filter("out_degree > 0").selectExpr(
                    "id", f"{damping}D * score / out_degree AS share"
                )
            )
            contributions = vertices.selectExpr("*", "0D AS share").union(
                messages.selectExpr("id", "0L", "0L", "share")
            )
            agg_exprs = aliased_exprs(
                out_degree="sum(out_degree)",
                in_degree="sum(in_degree)",
                received="sum(share)",
            )
            received = contributions.groupBy("id").agg(*agg_exprs)
            received, metrics = checkpointer.store_measured(
                received, passed="sum(received)"
            )
            # Distribute the score not sent along edges (teleportation and dangling vertices) evenly.
            base_score = (1 - (metrics["passed"] or 0)) / vertex_count
            scores = received.selectExpr(
                "id", "out_degree", "in_degree", f"received + {base_score!r}D AS score"
            )
    return scores.drop("out_degree")


def propagate_labels(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Run label propagation on symmetric edges for exactly `num_iterations` and return (id, label).

    Each vertex starts with its own id as its label. In each iteration, it takes the most frequent label
    among itself and its neighbours. Ties go to the lowest label.
    """
    vertices = edges.select("src").distinct()
    labels = vertices.selectExpr("src AS id", "src AS label")
    checkpointer = IterationCheckpointer(edges.sparkSession, "labels")
    with messenger(edges.union(vertices.selectExpr("src", "src AS dst"))) as send:
        for step in range(1, num_iterations + 1):
            labels = mode_per_key(send(labels), ["id"], "label").drop("votes")
            if step % _STEPS_PER_CHECKPOINT == 0 or step == num_iterations:
                labels = checkpointer.store(labels)
    return labels


def propagate_seed_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate the materialized `seeds` (id, label) over symmetric edges and return (id, label, votes, step).

    In each step, every unlabelled vertex with labelled neighbours permanently takes their most frequent label.
    Ties go to the lowest label. Seeds have step 0 and zero votes; unreachable vertices are omitted.
    """
    scratch_path = new_scratch_path(edges.sparkSession, "frontiers")
    frontier_size = seeds.count()
    active_edges = materialize(
        lookup_join(
            edges, seeds.selectExpr("id AS dst"), ["dst"], "left_anti", frontier_size
        ),
        "open-edges",
    )
    frontier = recent = seeds.select("id", "label")
    for step in itertools.count(1):
        messages = lookup_join(
            active_edges, frontier.toDF("src", "label"), ["src"], size=frontier_size
        ).selectExpr("dst AS id", "label")
        reached = overwrite(
            mode_per_key(messages, ["id"], "label").join(recent, "id", "left_anti"),
            f"{scratch_path}/step={step}",
        )
        if not (frontier_size := reached.count()):
            break
        # Only track the last two frontiers, since they contain all labelled neighbours of the current one.
        frontier, recent = reached.drop("votes"), reached.drop("votes").union(frontier)
    seed_labels = seeds.selectExpr("id", "label", "0L AS votes", "0 AS step")
    return seed_labels.union(
        edges.sparkSession.read.schema(seed_labels.schema).parquet(scratch_path)
    )


def compute_hop_distances(
    pairs: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return (src, dst, hops) for the materialized `pairs` that are at most `max_hops` apart over symmetric edges.

    Uses bidirectional search, starting with one hop from each endpoint and increasing the radius only for unresolved pairs.
    """
    hubs = (
        edges.groupBy("src")
        .count()
        .filter(f"count > {HUB_DEGREE.of(edges.sparkSession)}")
    )
    search = _HubAvoidingSearch(
        edges, *materialize_with_count(hubs.selectExpr("src AS id"), "hubs")
    )
    results = []
    for radius in range(1, math.ceil(max_hops / 2) + 1):
        if results:
            pairs = materialize(
                pairs.join(results[-1], ["src", "dst"], "left_anti"), "open-pairs"
            )
        distances = search.meet(pairs, radius).filter(
            f"hops <= {min(2 * radius, max_hops)}"
        )
        results.append(materialize(distances, "hops"))
    return reduce(DataFrame.union, results)


@dataclass(frozen=True)
class _HubAvoidingSearch:
    """Breadth-first search that stops at hubs, to avoid replicating a hub's neighbourhood for each of its neighbours.

    Instead, a hub near an endpoint acts as a proxy for that endpoint and is searched once as a separate origin.
    """

    edges: DataFrame
    hubs: DataFrame
    hub_count: int

    def meet(self, pairs: DataFrame, radius: int) -> DataFrame:
        """Search from both endpoints and return (src, dst, hops). Distances up to twice `radius` are exact."""
        origins = pairs.selectExpr("explode(array(src, dst)) AS origin").distinct()
        proxy_pairs = pairs.selectExpr(
            "src", "dst", "src AS near_src", "dst AS near_dst", "0 AS hops"
        )
        if self.hub_count and radius > 1:
            proxies = materialize(self._stand_ins(origins, radius - 1), "stand-ins")
            proxy_pairs = balanced_join(
                pairs, proxies.toDF("src", "near_src", "src_hops"), ["src"]
            )
            proxy_pairs = balanced_join(
                proxy_pairs, proxies.toDF("dst", "near_dst", "dst_hops"), ["dst"]
            )
            proxy_pairs = materialize(
                proxy_pairs.withColumn("hops", F.expr("src_hops + dst_hops")), "legs"
            )
            origins = proxies.selectExpr("id AS origin").distinct()
        join_keys = ["near_src", "near_dst"]
        reached = materialize(
            self._within(origins, radius).toDF("owner", "item", "hops"), "reached"
        )
        common_vertices = find_shared_items(
            proxy_pairs.select(*join_keys).distinct(), join_keys, reached
        ).groupBy(*join_keys)
        paths = lookup_join(
            proxy_pairs,
            common_vertices.agg(F.expr("min(hops_small + hops_large) AS middle")),
            join_keys,
        )
        return paths.groupBy("src", "dst").agg(F.expr("min(hops + middle) AS hops"))

    def _stand_ins(self, origins: DataFrame, radius: int) -> DataFrame:
        """Return (origin, id, hops) for each origin's proxies: the origin itself and all hubs within `radius` hops."""
        reached = replace(self, hub_count=0)._within(origins, radius)
        hubs = lookup_join(
            reached.filter("hops > 0"), self.hubs, ["id"], "left_semi", self.hub_count
        )
        return origins.selectExpr("origin", "origin AS id", "0 AS hops").unionByName(
            hubs
        )

    def _within(self, origins: DataFrame, radius: int) -> DataFrame:
        """Return (origin, id, hops) for the vertices reachable within `radius` hops without passing through a hub."""
        reached = origins.selectExpr("origin", "origin AS id", "0 AS hops")
        for hops in range(radius):
            reached = materialize(reached, "reached")
            frontier = reached.filter(f"hops = {hops}")
            if hops and self.hub_count:
                frontier = lookup_join(
                    frontier, self.hubs, ["id"], "left_anti", self.hub_count
                )
            neighbours = balanced_join(
                frontier, self.edges.selectExpr("src AS id", "dst"), ["id"]
            )
            reached = reached.union(
                neighbours.selectExpr("origin", "dst", "hops + 1")
            ).groupBy("origin", "id")
            reached = reached.agg(F.expr("min(hops) AS hops"))
        return reached
