"""Compare skew-resistant operators with plain Spark or brute force, using low thresholds to force splitting."""

import itertools
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, great_circle_km, collect_sorted_rows
from tests.tables import make_df
from waypost.operators import graphs
from waypost.operators.graphs import (
    connected_components,
    compute_hop_distances,
    page_rank,
    symmetrize_edges,
)
from waypost.operators.joins import balanced_join, lookup_join, repeat_rows
from waypost.operators.nearest import find_nearest_neighbours, with_nearest_place
from waypost.operators.proximity import join_within_radius
from waypost.operators.sequences import Sequences
from waypost.operators.tile_search import RankingSpec, rank_tile
from waypost.operators.zone_map import ZoneMap
from waypost.settings import BLOCK_ROWS, BROADCAST_ROWS, HUB_DEGREE, INLINE_PLACES
from waypost.storage.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_huge")

POINT_SCHEMA = "id bigint, lat double, lon double"
EDGE_SCHEMA = "src bigint, dst bigint"

# AQE would otherwise coalesce a few hundred rows into one partition, regardless of their distribution.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_sequence_scan_splits_hot_key_and_matches_window_functions(spark):
    rng = random.Random(1)
    values = [
        (rng.choice([0, 0, 0, 1, rng.randrange(50)]), n, rng.choice([None, n]))
        for n in range(1500)
    ]
    df = make_df(
        spark,
        [(key, n, None if 300 < n < 700 else v) for key, n, v in values],
        "key int, n int, v int",
    )
    sequences = Sequences.fit(df, "key", ["n"])
    sliced_df = sequences.spread(df)
    assert 0 in sequences.hot_keys
    assert (
        sliced_df.groupBy(*sequences.parts).count().agg(F.max("count")).first()[0] < 100
    )

    window = "OVER (PARTITION BY key ORDER BY n)"
    offset_exprs = [f"{func}(v) IGNORE NULLS {window}" for func in ("lag", "lead")]
    expected_df = df.selectExpr(
        "*", *offset_exprs, f"sum(n) {window}", "sum(n) OVER (PARTITION BY key)"
    )
    result_df = sequences.scan(
        sliced_df,
        previous={"a": "v"},
        following={"b": "v"},
        running={"c": "n"},
        overall={"d": "n"},
    )
    assert collect_sorted_rows(result_df.drop("slice")) == collect_sorted_rows(
        expected_df
    )


def test_sequence_scan_scales_to_max_split_points(spark):
    df = spark.range(130_000).selectExpr("int(id < 0) AS key", "id AS n")
    split_points_df = spark.sql(
        "SELECT 0 AS key, transform(sequence(2L, 129998L, 2L), n -> struct(n)) AS cuts"
    )
    sequences = Sequences(
        "key", ("n",), cuts=split_points_df, hot_keys=(0,), most_cuts=64_999
    )
    joined_df = sequences.attach(
        sequences.spread(df), spark.sql("SELECT 0 AS key, 1 AS step")
    )
    result_df = sequences.scan(joined_df, running={"place": "step"})
    assert (
        result_df.selectExpr("count_if(place = n + 1 AND slice = n DIV 2)").first()[0]
        == 130_000
    )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    keys = [0] * 150 + [1, 2, 2, None]
    left_df = make_df(spark, [(key, n) for n, key in enumerate(keys)], "key int, a int")
    right_df = make_df(
        spark, [(key, n % 100) for n, key in enumerate(keys)], "key int, b int"
    )
    joined_df = balanced_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark):
    df = spark.range(400).selectExpr("id DIV 300 AS key", "id")
    lookup_df = spark.range(3).selectExpr(
        "id AS key", "7 AS v", "8 AS left_blocks", "9 AS right_block"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"])
    ) == collect_sorted_rows(df.join(lookup_df, "key"))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_left_lookup_joins_distribute_hot_and_null_keys(spark, configure, how):
    configure(NO_COALESCE_CONF)
    df = spark.range(1_500).selectExpr("nullif(id % 3, 2) AS key", "id")
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (None, "c")], "key bigint, v string"
    )
    result_df = lookup_join(df, lookup_df, ["key"], how)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(result_df) < 0.25


@pytest.mark.parametrize("growth", [1, 10**6])
def test_repeat_rows_produces_exact_counts(spark, growth):
    repeat_counts = {1: 1, 2: 10_000, 3: 10_001, 4: 250_000}
    repeated_df = repeat_rows(
        make_df(spark, list(repeat_counts.items()), "id int, times bigint"),
        "times",
        growth,
    )
    assert dict(repeated_df.groupBy("id").count().collect()) == repeat_counts


def scattered(count, degrees):
    """Generate points near the poles, the antimeridian, the origin and a mid-latitude location, plus 12 duplicates."""
    rng = random.Random(2)
    points = [(12.0, 34.0)] * 12
    for lat, lon in itertools.islice(
        itertools.cycle([(90, 0), (-90, 0), (20, 180), (0, 0), (-35, 135)]), count
    ):
        lon += rng.uniform(-1, 1) * (180 if abs(lat) == 90 else degrees)
        points.append(
            (
                max(-90.0, min(90.0, lat + rng.uniform(-degrees, degrees))),
                (lon + 180) % 360 - 180,
            )
        )
    return dict(enumerate(points))


@pytest.mark.parametrize("radius_km", [0.001, 1.0, 3000.0])
def test_join_within_radius_returns_each_pair_once(spark, radius_km):
    points = scattered(200, radius_km / 50)
    df = make_df(
        spark, [(n, *position) for n, position in points.items()], POINT_SCHEMA
    )
    expected = [
        (a, b)
        for a in points
        for b in points
        if great_circle_km(points[a], points[b]) <= radius_km
    ]
    assert (
        sorted(
            collect_sorted_rows(
                join_within_radius(df, df, radius_km).select("id_left", "id_right")
            )
        )
        == expected
    )


@pytest.mark.parametrize(("count", "degrees"), [(2, 3.0), (150, 3.0), (400, 0.00003)])
def test_nearest_neighbours_match_brute_force_across_distances_and_densities(
    spark, count, degrees
):
    points, expected = scattered(count, degrees), []
    for point_id, position in points.items():
        distances = {
            other: great_circle_km(position, points[other])
            for other in points
            if other != point_id
        }
        nearest = sorted(
            distances, key=lambda other: (round(distances[other] * 1000), other)
        )[:3]
        expected += [
            (point_id, rank, other, distances[other])
            for rank, other in enumerate(nearest, start=1)
        ]
    df = make_df(
        spark, [(n, *position) for n, position in points.items()], POINT_SCHEMA
    )
    assert_same_rows(collect_sorted_rows(find_nearest_neighbours(df, 3)), expected)


def test_nearest_place_handles_empty_tile_blocks_from_duplicate_positions(spark):
    duplicates_df = spark.range(0, 1000, 1, 2).selectExpr("10D AS lat", "20D AS lon")
    places_df = make_df(spark, [(1, 50.0, 20.0), (2, 11.0, 20.0)], POINT_SCHEMA)
    assert collect_sorted_rows(
        with_nearest_place(duplicates_df, places_df).groupBy("place_id").count()
    ) == [(2, 1000)]


def test_large_tile_search_matches_full_distance_matrix():
    rng = np.random.default_rng(3)
    queries = np.concatenate(
        [rng.standard_cauchy((2000, 3)).clip(-900, 900), np.zeros((500, 3))]
    )
    targets = rng.normal(size=(1500, 3))

    def to_arrow(points, side):
        return pa.table(
            [np.arange(len(points)), *points.T],
            [f"{name}_{side}" for name in ("id", *"xyz")],
        )

    actual = rank_tile(
        to_arrow(queries, "left"),
        to_arrow(targets, "right"),
        RankingSpec(4, margin_km=1e-12, step_km=1e-12),
    )
    expected = np.linalg.norm(queries[:, None] - targets, axis=2).argsort(axis=1)[:, :4]
    assert actual["id_right"].to_pylist() == expected.ravel().tolist()


@pytest.mark.parametrize("inline_places", [64, 0])
def test_zone_match_breaks_ties_by_lexicographically_lowest_id(
    spark, configure, inline_places
):
    configure({INLINE_PLACES.key: inline_places})
    centres = [("9", 40.0, 10.0), ("10", 40.0, 20.0), ("8", 40.0, 30.0)]
    places_df = make_df(spark, centres, "id string, lat double, lon double")
    df = make_df(
        spark,
        [(1, 41.0, 15.0), (2, 41.0, 25.0), (3, 90.0, 0.0), (4, 41.0, 14.99999)],
        POINT_SCHEMA,
    )
    assert dict(ZoneMap(places_df).match(df).select("id", "zone_id").collect()) == {
        1: "10",
        2: "10",
        3: "10",
        4: "9",
    }


@pytest.mark.parametrize("inline_places", [64, 0])
def test_zone_match_distinguishes_centres_centimetres_apart(
    spark, configure, inline_places
):
    configure({INLINE_PLACES.key: inline_places})
    places_df = make_df(
        spark,
        [("1", -33.0, 151.0), ("2", -33.000002, 151.0)],
        "id string, lat double, lon double",
    )
    df = make_df(
        spark,
        [(1, -33.000002, 151.0), (2, -33.00000101, 151.0), (3, -33.00000099, 151.0)],
        POINT_SCHEMA,
    )
    assert dict(ZoneMap(places_df).match(df).select("id", "zone_id").collect()) == {
        1: "2",
        2: "2",
        3: "1",
    }


def test_non_inlined_zone_map_avoids_skew_on_null_and_duplicate_positions(
    spark, configure
):
    configure({INLINE_PLACES.key: 0, **NO_COALESCE_CONF})
    df = spark.range(1_200).selectExpr(
        "id", "if(id < 600, NULL, 1D) AS lat", "2D AS lon", "'text' AS message"
    )
    zoned_df = ZoneMap(
        make_df(spark, [("1", 0.0, 0.0)], "id string, lat double, lon double")
    ).annotate(df)
    assert dict(zoned_df.groupBy("zone_id").count().collect()) == {None: 600, "1": 600}
    assert max_partition_fraction(zoned_df) < 0.25


def test_connected_components_separates_chains_and_star(spark):
    ids = random.Random(4).sample(range(-(10**6), 10**6), 600)
    groups = [ids[:300], ids[300:302], ids[302:]]
    edges = [
        *itertools.pairwise(groups[0]),
        tuple(groups[1]),
        *[(groups[2][0], leaf) for leaf in groups[2][1:]],
    ]
    result_df = (
        connected_components(make_df(spark, edges, EDGE_SCHEMA))
        .groupBy("component")
        .agg(F.collect_list("id"))
    )
    assert sorted(sorted(members) for _, members in result_df.collect()) == sorted(
        map(sorted, groups)
    )


def make_hub_graph():
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(1, 120), 2))) for _ in range(110)}
    return sorted(edges | {(0, leaf) for leaf in range(1, 45)})


def test_page_rank_with_a_sharded_hub(spark):
    edges = make_hub_graph()
    degrees = Counter(src for src, _ in edges)
    vertices = set(itertools.chain(*edges))
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(3):
        base = (0.15 + 0.85 * sum(scores[v] for v in vertices if not degrees[v])) / len(
            vertices
        )
        scores = {
            v: base
            + 0.85 * sum(scores[src] / degrees[src] for src, dst in edges if dst == v)
            for v in vertices
        }
    assert dict(
        page_rank(make_df(spark, edges, EDGE_SCHEMA), 3, 0.85)
        .select("id", "score")
        .collect()
    ) == pytest.approx(scores)


def test_hop_distances_match_bfs_on_hub_graph(spark):
    edges, expected = make_hub_graph(), []
    for start in range(120):
        hops = {start: 0}
        for depth in range(1, 5):
            hops = {
                end: depth for edge in edges if hops.keys() & set(edge) for end in edge
            } | hops
        expected += [(start, end, count) for end, count in hops.items() if start < end]
    pairs_df = make_df(spark, list(itertools.combinations(range(120), 2)), EDGE_SCHEMA)
    assert_same_rows(
        collect_sorted_rows(
            compute_hop_distances(
                pairs_df, symmetrize_edges(make_df(spark, edges, EDGE_SCHEMA)), 4
            )
        ),
        expected,
    )


def test_hop_distances_avoid_row_explosion_on_medium_degree_hub(
    spark, configure, monkeypatch
):
    # The hub's degree (300) is below the square root of the vertex count.
    configure(
        {
            setting.key: setting.default
            for setting in (HUB_DEGREE, BROADCAST_ROWS, BLOCK_ROWS)
        }
    )
    hub_edges_df = spark.range(1, 301).selectExpr("0L AS src", "id AS dst")
    leaf_edges_df = spark.range(1, 301).selectExpr("id", "id + 1000")
    other_edges_df = spark.range(2_000, 102_000, 2).selectExpr("id", "id + 1")
    row_counts = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    pairs_df = spark.range(1, 300).selectExpr("id AS src", "id + 1001 AS dst")
    result_df = compute_hop_distances(
        pairs_df,
        symmetrize_edges(hub_edges_df.union(leaf_edges_df).union(other_edges_df)),
        4,
    )
    assert collect_sorted_rows(result_df.groupBy("hops").count()) == [(3, 299)]
    assert max(row_counts) < 5_000


def test_page_rank_retains_only_latest_iteration_files(spark):
    scores_df = page_rank(make_df(spark, [(1, 2), (2, 3)], EDGE_SCHEMA), 4, 0.85)
    iterations_dir = Path(scores_df.inputFiles()[0].removeprefix("file://")).parents[2]
    assert len(list(iterations_dir.iterdir())) == 1
