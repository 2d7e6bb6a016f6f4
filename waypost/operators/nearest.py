"""Exact k-nearest-neighbour search between two tables of any size, with no distance limit.

Space is partitioned into *tiles*: a grid cell of queries plus all candidate targets for those
queries. Cells are subdivided until a tile's targets fit in one task, and a tile with many queries
is salted into blocks. Each task then searches its own tile. If targets are too dense even for the
smallest cells, they are also hashed into parts, and the results of all parts are merged and re-ranked.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waypost.functions.columns import aliased_exprs, suffix_columns
from waypost.functions.geo import EARTH_RADIUS_KM, haversine_km
from waypost.operators import tile_search
from waypost.operators.extremes import top_n_per_key
from waypost.operators.grid import TOLERANCE_KM, CellSearch, with_xyz
from waypost.operators.tile_search import RankingSpec, rank_tile
from waypost.settings import TILE_TARGETS
from waypost.storage.scratch import materialize

# Pickle the search module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(tile_search)

# Places whose distances differ by less than this are treated as tied.
TIE_TOLERANCE_KM = 1e-9

METRE_KM = 0.001

_POSITION_COLUMNS = ["lat", "lon"]

# The Earth's surface intersects about 1,200 cells of this size, few enough to compare all pairs.
_INITIAL_CELL_SIZE_KM = 800.0

# A tile's targets are replicated to every block. This ratio keeps the replicas a small part of the shuffle.
_QUERIES_PER_TARGET = 4


def with_nearest_place(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add `place_id` and `distance_km` of the nearest of the `places` (id, lat, lon); ties go to the lowest id.

    The rows must have valid coordinates. They are read several times and all their columns are
    shuffled, so pass a scan with only the required columns.
    """
    deduplicated_places = places.groupBy(*_POSITION_COLUMNS).agg(
        F.expr("min(id) AS id")
    )
    matches = _knn_join(
        rows,
        materialize(deduplicated_places, "centres"),
        RankingSpec(1, TIE_TOLERANCE_KM, step_km=math.inf),
    )
    input_columns = [f"{name}_left AS {name}" for name in rows.columns]
    return matches.selectExpr(*input_columns, "id_right AS place_id", "distance_km")


def find_nearest_neighbours(
    points: DataFrame, k: int, on: Sequence[str] = (), queries: DataFrame | None = None
) -> DataFrame:
    """Return (*on, id, rank, other_id, distance_km) for each query's `k` nearest `points`, excluding itself.

    `queries` defaults to `points` (id, lat, lon), and both must be materialized. Neighbours must
    match on the join keys `on`. They are ranked by distance rounded to metres and then by id, so
    only the lowest ids among points with identical coordinates can be selected.
    """
    candidates = materialize(
        top_n_per_key(points, [*on, *_POSITION_COLUMNS], "id", k + 1).drop("rank"),
        "contenders",
    )
    ranking = RankingSpec(k, METRE_KM, METRE_KM, skip_own_id=True)
    matches = _knn_join(points if queries is None else queries, candidates, ranking, on)
    query_columns = [f"{name}_left AS {name}" for name in (*on, "id")]
    return matches.selectExpr(
        *query_columns, "rank", "id_right AS other_id", "distance_km"
    )


def _knn_join(
    queries: DataFrame, targets: DataFrame, ranking: RankingSpec, on: Sequence[str] = ()
) -> DataFrame:
    """Join queries (suffix `_left`) to their nearest targets (suffix `_right`), adding `rank` and `distance_km`."""
    schema = StructType(
        [
            *suffix_columns(queries, "left").schema,
            *suffix_columns(targets, "right").schema,
        ]
    ).add("rank", "integer")
    left, right = (
        with_xyz(points).withColumn("weight", F.lit(1)) for points in (queries, targets)
    )
    search = CellSearch(left, right, _INITIAL_CELL_SIZE_KM, on)
    tiles = _build_tiles(search, ranking)

    # The salt includes the source partition id, which distinguishes duplicate queries and is stable across retries.
    tile_keys = ["level", "cell_left"]
    salted_queries = (
        suffix_columns(search.members(left.drop("weight")), "left", ["level"])
        .selectExpr("*", "xxhash64(spark_partition_id(), *) AS lot")
        .join(tiles.select(*tile_keys, "blocks", "parts").distinct(), tile_keys)
        .select(
            "*",
            *aliased_exprs(
                block="pmod(lot, blocks)", part="explode(sequence(0L, parts - 1))"
            ),
        )
        .drop("lot", "blocks", "parts")
    )
    salted_targets = (
        suffix_columns(search.members(right.drop("weight")), "right", ["level"])
        .join(tiles, ["level", "cell_right"])
        .select(
            "*",
            *aliased_exprs(
                block="explode(sequence(0L, blocks - 1))",
                part="pmod(xxhash64(id_right), parts)",
            ),
        )
        .drop("cell_right", "blocks", "parts")
    )

    def search_tile(tile_queries: pa.Table, tile_targets: pa.Table) -> pa.Table:
        return rank_tile(
            tile_queries if len(tile_targets) else tile_queries[:0],
            tile_targets,
            ranking,
        ).select(schema.names)

    group_keys = [*tile_keys, "block", "part"]
    matches = (
        salted_queries.groupBy(*group_keys)
        .cogroup(salted_targets.groupBy(*group_keys))
        .applyInArrow(search_tile, schema)
    )
    matches = matches.withColumn(
        "distance_km", haversine_km("lat_left", "lon_left", "lat_right", "lon_right")
    )
    if not ranking.skip_own_id or tiles.filter("parts > 1").isEmpty():
        return matches
    order_by = f"floor(distance_km / {ranking.step_km}D + 0.5D), id_right"
    return top_n_per_key(
        matches, [f"{name}_left" for name in (*on, "id")], order_by, ranking.count
    )


def _build_tiles(search: CellSearch, ranking: RankingSpec) -> DataFrame:
    """Return (level, cell_left, cell_right, blocks, parts), pairing each query cell with its candidate target cells.

    Targets are split into parts only if the queries have ids, which are needed to merge the partial results.
    """
    target_count = "sum(points_right) OVER (PARTITION BY cell_left)"
    max_targets = TILE_TARGETS.of(search.left.sparkSession)

    def prune_and_flag(pairs: DataFrame) -> DataFrame:
        # Every query in a cell has enough targets within `reach`, so more distant cells can be pruned.
        cumulative_targets = (
            "sum(points_right) OVER (PARTITION BY cell_left ORDER BY span)"
        )
        has_enough_targets = f"covered >= {ranking.count + ranking.skip_own_id}"
        search_radius = f"min(if({has_enough_targets}, span, double('inf'))) OVER (PARTITION BY cell_left)"
        return (
            pairs.selectExpr("*", f"{cumulative_targets} AS covered")
            .selectExpr(
                "*", f"{search_radius} + {ranking.margin_km + TOLERANCE_KM}D AS reach"
            )
            .filter("gap <= reach")
            .selectExpr(
                "level",
                "cell_left",
                "cell_right",
                f"ceil(points_left / {_QUERIES_PER_TARGET * max_targets}) AS blocks",
                f"if({ranking.skip_own_id}, ceil({target_count} / {max_targets}), 1L) AS parts",
                f"is_divisible AND {target_count} > {max_targets} AS split",
            )
        )

    return search.descend(
        search.neighbouring_pairs(2 * EARTH_RADIUS_KM + TOLERANCE_KM), prune_and_flag
    ).drop("split")
