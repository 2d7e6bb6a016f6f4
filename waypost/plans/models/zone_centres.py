"""Cluster user positions into zone centres, as a candidate replacement for the manually maintained city list."""

import logging
import math

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.grid import AXES, with_xyz
from waypost.operators.zone_map import ZoneMap
from waypost.plans.social import positions
from waypost.sources.places import CSV_DECIMALS, write_places_csv
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Convergence tolerance: training ends when no centre moves farther than this.
_TOLERANCE_KM = 0.05
_MAX_ITERATIONS = 100

# Higher than Spark's default, so that small, remote cities get an initial centre.
_INIT_STEPS = 5

_CENTRE_SCHEMA = pa.schema(
    {"id": pa.string(), "lat": pa.float64(), "lon": pa.float64()}
)


def learn_centres(
    events: DataFrame,
    cities: ZoneMap,
    max_centres: int = 48,
    max_distance_km: float = 300.0,
    seed: int = 1,
) -> DataFrame:
    """Fit up to `max_centres` centres (centre_id, lat, lon), each with its user count and sum of squared distances.

    k-means runs on the latest positions in 3D Cartesian space, so clusters can span the antimeridian. Users
    over `max_distance_km` from every known city are excluded as outliers: each would form its own cluster.
    """
    positions_near_cities = (
        cities.match(positions(events))
        .filter(f"distance <= {max_distance_km}")
        .select("lat", "lon")
    )
    user_positions, user_count = materialize_with_count(
        positions_near_cities, "settled-positions"
    )
    centres = _fit_k_means(user_positions, max_centres, seed) if user_count else []
    centre_rows = [
        {"id": f"{index:09d}", "lat": lat, "lon": lon}
        for index, (lat, lon) in enumerate(centres)
    ]
    places = user_positions.sparkSession.createDataFrame(
        pa.Table.from_pylist(centre_rows, _CENTRE_SCHEMA)
    )
    cluster_stats = (
        ZoneMap(places.selectExpr("*", "struct(lat, lon) AS centre"))
        .match(user_positions)
        .groupBy("zone_id", "centre")
    )
    cluster_stats = cluster_stats.agg(
        *aliased_exprs(user_count="count(*)", squared_km="sum(distance * distance)")
    )
    indexed_clusters = cluster_stats.selectExpr(
        "posexplode(sort_array(collect_list(struct(*)))) AS (index, zone)"
    )
    return indexed_clusters.selectExpr(
        "index + 1 AS centre_id", "zone.centre.*", "zone.user_count", "zone.squared_km"
    )


def _fit_k_means(points: DataFrame, k: int, seed: int) -> list[tuple[float, float]]:
    vectors = with_xyz(points).select(array_to_vector(F.array(*AXES)).alias("features"))
    kmeans = KMeans(
        k=k,
        seed=seed,
        initSteps=_INIT_STEPS,
        tol=_TOLERANCE_KM,
        maxIter=_MAX_ITERATIONS,
    )
    model = kmeans.fit(vectors)
    if model.summary.numIter < _MAX_ITERATIONS:
        log.info("The centres settled after %d iterations", model.summary.numIter)
    else:
        log.warning("The centres had not settled after %d iterations", _MAX_ITERATIONS)
    centres_radians = [
        (math.atan2(z, math.hypot(x, y)), math.atan2(y, x))
        for x, y, z in model.clusterCenters()
    ]
    return sorted(
        tuple(round(math.degrees(angle), CSV_DECIMALS) for angle in position)
        for position in centres_radians
    )


def write_learned_centres(
    events: DataFrame, cities: ZoneMap, csv_path: str
) -> DataFrame:
    """Fit centres, write them as a city list that the mart jobs can read, and return them."""
    centres = materialize(learn_centres(events, cities), "centres")
    places = centres.selectExpr(
        "centre_id AS id", "concat('Centre ', centre_id) AS city", "lat", "lon"
    )
    write_places_csv(places, csv_path)
    return centres


def learned_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 48 centres fitted to user positions, and write them as a city list to evaluate in the marts."""
    dataset = Dataset(spark, data_dir)
    return write_learned_centres(
        dataset.events(), dataset.zones(), new_scratch_path(spark, "learned-cities")
    )
