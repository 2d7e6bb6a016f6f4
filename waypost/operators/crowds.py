"""Compute weight sums and nearest neighbours within a radius, without enumerating all pairs in dense cells."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.columns import aliased_exprs
from waypost.operators.grid import with_xyz
from waypost.operators.joins import lookup_join
from waypost.operators.nearest import METRE_KM, find_nearest_neighbours
from waypost.operators.proximity import (
    with_grid_cell,
    join_within_radius,
    explode_probe_cells,
    sum_weight_within_radius,
)
from waypost.settings import CROWD_POINTS
from waypost.storage.scratch import materialize, materialize_with_count

_ENDPOINT_COLUMNS = ["id", "other_id"]
_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class Crowds:
    """Materialized `points` (id, lat, lon, weight, ...) split by cell density. Neighbours must match on the keys `on`.

    `scattered` holds the points in sparse grid cells. Few of them are near any given point, so they are joined
    directly. `packed` holds those in dense cells, which are searched by cell for the nearby query points in `beside`.
    """

    points: DataFrame
    radius_km: float
    on: Sequence[str]
    scattered: DataFrame
    packed: DataFrame | None = None
    beside: DataFrame | None = None

    @classmethod
    def of(cls, points: DataFrame, radius_km: float, on: Sequence[str]) -> "Crowds":
        keys = [*on, "cell"]
        gridded = with_grid_cell(points, radius_km)
        dense_cells = (
            gridded.groupBy(*keys)
            .count()
            .filter(f"count > {CROWD_POINTS.of(points.sparkSession)}")
        )
        dense_cells, dense_cell_count = materialize_with_count(
            dense_cells.drop("count"), "crowded-cells"
        )
        if not dense_cell_count:
            return cls(points, radius_km, on, points)

        def join_dense_cells(df: DataFrame, how: str) -> DataFrame:
            return lookup_join(df, dense_cells, keys, how, dense_cell_count).select(
                *points.columns
            )

        query_points = join_dense_cells(
            explode_probe_cells(points, radius_km), "left_semi"
        ).distinct()
        subsets = (
            join_dense_cells(gridded, "left_anti"),
            join_dense_cells(gridded, "left_semi"),
            query_points,
        )
        return cls(
            points, radius_km, on, *(materialize(df, "crowds") for df in subsets)
        )

    def weights(self) -> DataFrame:
        """Return (*on, id, weight, nearby). A point's `nearby` values sum to the weight in its radius, including its own."""
        sparse = self._listed().selectExpr(
            *self.on, "id_left AS id", "weight_left AS weight", "weight_right AS nearby"
        )
        if self.packed is None:
            return sparse
        keys = [*self.on, "id", "weight"]
        return sparse.union(
            sum_weight_within_radius(
                with_xyz(self.packed),
                keys,
                self.radius_km,
                self.on,
                with_xyz(self.beside),
            )
        )

    def nearest(self, k: int, excluded_pairs: DataFrame) -> DataFrame:
        """Return (id, other_id, distance_km) for a superset of each point's `k` nearest neighbours within the radius.

        Omits the materialized `excluded_pairs` (id, other_id). If that leaves too few, the search retries with a higher limit.
        """
        sparse_pairs = self._listed().selectExpr(
            "id_left AS id", "id_right AS other_id", "distance_km"
        )
        neighbours = sparse_pairs.filter("id != other_id").join(
            excluded_pairs, _ENDPOINT_COLUMNS, "left_anti"
        )
        queries, limit = self.beside, 2 * k
        while queries is not None:
            candidates = find_nearest_neighbours(
                self.packed.drop("weight"), limit, self.on, queries.drop("weight")
            )
            candidates = candidates.filter(
                F.col("distance_km") <= self.radius_km + METRE_KM
            )
            candidates = candidates.join(
                excluded_pairs.withColumn("is_excluded", F.lit(True)),
                _ENDPOINT_COLUMNS,
                "left",
            )
            is_usable = F.isnull("is_excluded") & (
                F.col("distance_km") <= self.radius_km
            )
            candidates = materialize(
                candidates.withColumn("is_usable", is_usable), "nearest"
            )
            neighbours = neighbours.union(
                candidates.filter("is_usable").select(*neighbours.columns)
            )

            counts = candidates.groupBy(*self.on, "id").agg(
                *aliased_exprs(seen="count(*)", usable="count_if(is_usable)")
            )
            incomplete = counts.filter(f"seen = {limit} AND usable < {k}")
            queries, query_count = materialize_with_count(
                queries.join(incomplete, [*self.on, "id"], "left_semi"), "seekers"
            )
            queries = queries if query_count else None
            limit = _EXPANSION_FACTOR * limit
        return neighbours

    def _listed(self) -> DataFrame:
        return join_within_radius(self.points, self.scattered, self.radius_km, self.on)
