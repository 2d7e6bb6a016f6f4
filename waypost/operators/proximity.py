"""Spatial joins and aggregations over points within a given radius."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import suffix_columns
from waypost.functions.geo import chord_km, haversine_km
from waypost.operators.grid import (
    AXES,
    CHORD_LENGTH_SQL,
    MIN_CELL_SIZE_KM,
    TOLERANCE_KM,
    CellSearch,
    cell_id_sql,
    explode_nearby_cells,
    with_xyz,
)
from waypost.operators.joins import balanced_join

# Larger cells mean fewer probe rows to shuffle but more points to compare.
_RADII_PER_CELL = 4


def join_within_radius(
    left: DataFrame, right: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join rows that match on the join keys `on` and are at most `radius_km` apart.

    Other columns get the suffix `_left` or `_right`, and `distance_km` is added. Each left row
    probes the grid cells that its search circle intersects, fewer than three on average.
    """
    probes = explode_probe_cells(left, radius_km)
    targets = with_grid_cell(right, radius_km)
    join_keys = [*on, "cell"]
    pairs = balanced_join(
        suffix_columns(probes, "left", join_keys),
        suffix_columns(targets, "right", join_keys),
        join_keys,
    )
    xyz_columns = [f"{axis}_{side}" for axis in AXES for side in ("left", "right")]
    return (
        filter_within_radius(pairs, radius_km)
        .withColumn("distance_km", _distance_km())
        .drop("cell", *xyz_columns)
    )


def with_grid_cell(rows: DataFrame, radius_km: float) -> DataFrame:
    """Add x, y, z and the `cell` that contains each row, on a grid sized for searches within `radius_km`."""
    return with_xyz(rows).selectExpr(
        "*", f"{cell_id_sql(_cell_size_km(radius_km))} AS cell"
    )


def explode_probe_cells(rows: DataFrame, radius_km: float) -> DataFrame:
    """Like `with_grid_cell`, but emit one row per `cell` that the row's search circle intersects."""
    return explode_nearby_cells(
        with_xyz(rows), _cell_size_km(radius_km), chord_km(radius_km)
    )


def sum_weight_within_radius(
    points: DataFrame,
    keys: Sequence[str],
    radius_km: float,
    on: Sequence[str] = (),
    queries: DataFrame | None = None,
) -> DataFrame:
    """Return (*keys, nearby) with the total weight within `radius_km` of each point, including its own.

    `points` is a materialized table with lat, lon, x, y, z and `weight`. Only points that match on
    the join keys `on` are summed. If `queries` is given (same requirements as `points`), totals are
    computed around those points instead. A cell fully inside the search circle contributes its
    pre-aggregated weight, so only points near the boundary are compared individually.
    """
    queries = points if queries is None else queries
    chord = chord_km(radius_km)

    def prune_and_flag(pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(f"gap <= {chord + TOLERANCE_KM}D").selectExpr(
            "*", f"span < {chord - TOLERANCE_KM}D AS whole"
        )
        return candidates.selectExpr("*", "NOT whole AND pays_to_split AS split")

    search = CellSearch(
        queries, points, max(chord, MIN_CELL_SIZE_KM) + TOLERANCE_KM, on
    )
    leaf_pairs = search.descend(
        search.neighbouring_pairs(chord + TOLERANCE_KM), prune_and_flag
    )
    interior_cells = leaf_pairs.filter("whole").groupBy(
        "level", F.expr("cell_left AS cell")
    )
    interior_weights = search.members(queries).join(
        interior_cells.agg(F.expr("sum(weight_right) AS nearby")), ["level", "cell"]
    )
    boundary_pairs = filter_within_radius(
        search.point_pairs(leaf_pairs.filter("NOT whole")), radius_km
    )
    partial_weights = interior_weights.select(*keys, "nearby").union(
        boundary_pairs.select(*[f"{key}_left" for key in keys], "weight_right")
    )
    return partial_weights.groupBy(*keys).agg(F.expr("sum(nearby) AS nearby"))


def filter_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    """Keep the point pairs at most `radius_km` apart. Haversine distance is computed only for borderline pairs."""
    chord = chord_km(radius_km)
    definitely_within = F.expr(f"{CHORD_LENGTH_SQL} < {chord - TOLERANCE_KM}D")
    possibly_within = F.expr(f"{CHORD_LENGTH_SQL} <= {chord + TOLERANCE_KM}D")
    return pairs.filter(
        possibly_within & (definitely_within | (_distance_km() <= radius_km))
    )


def _cell_size_km(radius_km: float) -> float:
    return max(_RADII_PER_CELL * chord_km(radius_km), MIN_CELL_SIZE_KM)


def _distance_km() -> Column:
    return haversine_km("lat_left", "lon_left", "lat_right", "lon_right")
