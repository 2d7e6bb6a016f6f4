"""Density-based clustering (DBSCAN) on the sphere, without enumerating all pairs in dense cells.

Grid cells are small enough that all points in a cell are neighbours. Every point in a cell with enough
weight is therefore a core point, and clusters are computed on the graph of cells instead of points.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import chord_km
from waypost.operators.graphs import connected_components
from waypost.operators.grid import (
    MIN_CELL_SIZE_KM,
    TOLERANCE_KM,
    CellSearch,
    cell_id_sql,
    with_xyz,
)
from waypost.operators.joins import lookup_join
from waypost.operators.proximity import filter_within_radius, join_within_radius
from waypost.storage.scratch import materialize


def find_density_clusters(
    points: DataFrame, radius_km: float, min_weight: int
) -> DataFrame:
    """Cluster the materialized `points` (id, lat, lon, weight) and return (id, is_core, cluster), excluding noise.

    A core point has at least `min_weight` total weight within `radius_km`, including its own. Connected
    core points form a cluster, identified by its lowest core id. A border point (a non-core point with
    a core neighbour) is assigned the lowest cluster id among its core neighbours.
    """
    cell_size_km = (chord_km(radius_km) - 2 * TOLERANCE_KM) / math.sqrt(3)
    if cell_size_km < MIN_CELL_SIZE_KM:
        raise ValueError(f"a radius of {radius_km} km is finer than the grid")
    gridded = with_xyz(points).selectExpr("*", f"{cell_id_sql(cell_size_km)} AS clique")
    dense_cells = (
        gridded.groupBy("clique")
        .agg(F.expr("sum(weight) AS total"))
        .filter(f"total >= {min_weight}")
    )
    sparse_points = lookup_join(gridded, dense_cells, ["clique"], "left_anti")
    sparse_points = materialize(
        sparse_points.select("id", "lat", "lon"), "loose-points"
    )

    # Sparse cells contain few points, so each point matches only a few of them in this join.
    neighbours = join_within_radius(sparse_points, points, radius_km).select(
        "id_left", "id_right", "weight_right"
    )
    neighbours = materialize(neighbours, "loose-neighbours")
    total_weights = neighbours.groupBy(F.expr("id_left AS id")).agg(
        F.expr("sum(weight_right) AS total")
    )
    non_core_ids = total_weights.filter(f"total < {min_weight}").select("id")
    core_points = materialize(
        gridded.join(non_core_ids, "id", "left_anti"), "core-points"
    )

    components = connected_components(
        _build_cell_edges(core_points, radius_km, cell_size_km)
    ).toDF("clique", "component")
    members = lookup_join(core_points, components, ["clique"], "left").selectExpr(
        "id", "coalesce(component, clique) AS component"
    )
    members = materialize(members, "core-components")
    cluster_ids = members.groupBy("component").agg(F.expr("min(id) AS cluster"))
    clustered = lookup_join(members, cluster_ids, ["component"]).select("id", "cluster")
    border_points = (
        neighbours.join(non_core_ids.toDF("id_left"), "id_left")
        .join(clustered.toDF("id_right", "cluster"), "id_right")
        .groupBy("id_left")
        .agg(F.expr("false AS is_core"), F.expr("min(cluster) AS cluster"))
    )
    return clustered.selectExpr("id", "true AS is_core", "cluster").union(border_points)


def _build_cell_edges(
    core_points: DataFrame, radius_km: float, cell_size_km: float
) -> DataFrame:
    """Return edges between cells with neighbouring core points. Stop searching a cell pair once it is known to be connected."""
    chord = chord_km(radius_km)

    def classify_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter(f"root_left < root_right AND gap <= {chord + TOLERANCE_KM}D")
            .selectExpr(
                "*",
                f"min(span) OVER (PARTITION BY root_left, root_right) < {chord - TOLERANCE_KM}D AS proven",
            )
            .selectExpr("*", "NOT proven AND pays_to_split AS split")
        )

    search = CellSearch(core_points, core_points, cell_size_km)
    leaf_pairs = search.descend(
        search.neighbouring_pairs(chord + TOLERANCE_KM), classify_pairs
    )
    point_matches = filter_within_radius(
        search.point_pairs(leaf_pairs.filter("NOT proven")), radius_km
    )
    cell_matches = leaf_pairs.filter("proven").select("root_left", "root_right")
    edges = cell_matches.union(point_matches.select("clique_left", "clique_right"))
    return materialize(edges.toDF("src", "dst").distinct(), "cell-links")
