"""User proximity reports, independent of channel membership.

Users with identical last positions are aggregated into one weighted point before any search,
so a default position shared by millions costs the same as a single user.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import haversine_km, is_valid_position
from waypost.functions.times import HOUR
from waypost.operators.density import find_density_clusters
from waypost.operators.grid import with_xyz
from waypost.operators.joins import lookup_join
from waypost.operators.nearest import find_nearest_neighbours
from waypost.operators.proximity import join_within_radius, sum_weight_within_radius
from waypost.plans.selections import filter_timed_events, with_actor
from waypost.plans.social import (
    PAIR_KEYS,
    SUGGESTION_RADIUS_KM,
    flag_messaged_pairs,
    get_messaged_pairs,
    positions,
)
from waypost.settings import BLOCK_ROWS
from waypost.storage.scratch import materialize

_POSITION_COLUMNS = ["lat", "lon"]


def _get_users_and_distinct_positions(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return user positions, and the distinct positions with their lowest user `id` and user count (`weight`)."""
    users = materialize(positions(events), "positions")
    points = users.groupBy(*_POSITION_COLUMNS).agg(
        *aliased_exprs(id="min(user_id)", weight="count(*)")
    )
    return users, materialize(with_xyz(points), "spots")


def count_nearby_users(
    events: DataFrame, radius_km: float = SUGGESTION_RADIUS_KM
) -> DataFrame:
    """For each user with a position, count neighbours within the radius and those with no messages exchanged."""
    users, points = _get_users_and_distinct_positions(events)
    nearby_counts = lookup_join(
        users,
        sum_weight_within_radius(points, _POSITION_COLUMNS, radius_km),
        _POSITION_COLUMNS,
    )
    nearby_contacts = (
        get_messaged_pairs(events)
        .join(users.toDF("user_left", "lat_left", "lon_left"), "user_left")
        .join(users.toDF("user_right", "lat_right", "lon_right"), "user_right")
        .filter(
            haversine_km("lat_left", "lon_left", "lat_right", "lon_right") <= radius_km
        )
    )
    counts = nearby_counts.selectExpr(
        "user_id", "nearby - 1 AS others", "0L AS known"
    ).union(
        nearby_contacts.selectExpr("explode(array(user_left, user_right))", "0L", "1L")
    )
    return counts.groupBy("user_id").agg(
        *aliased_exprs(neighbours="sum(others)", strangers="sum(others - known)")
    )


def find_nearest_users(events: DataFrame, k: int = 5) -> DataFrame:
    """Find the `k` nearest neighbours of each user with a position, with no distance limit.

    Neighbours are ranked by distance in whole metres, then by id.
    """
    users = materialize(
        positions(events).withColumnRenamed("user_id", "id"), "positions"
    )
    return find_nearest_neighbours(users, k).toDF(
        "user_id", "rank", "neighbour_id", "distance_km"
    )


def find_hotspots(
    events: DataFrame, radius_km: float = 0.5, min_neighbours: int = 3
) -> DataFrame:
    """Label each user with a position as 'core', 'border' or 'noise', and add their hotspot's id and size.

    Core users have at least `min_neighbours` others within the radius. A hotspot is a DBSCAN cluster
    of connected core users and their adjacent border users, identified by its lowest core user id.
    """
    users, points = _get_users_and_distinct_positions(events)
    clusters = find_density_clusters(
        points.select("id", "lat", "lon", "weight"), radius_km, min_neighbours + 1
    )
    clustered = materialize(points.join(clusters, "id"), "clustered-spots")
    sizes = clustered.groupBy("cluster").agg(F.expr("sum(weight) AS hotspot_size"))
    role_expr = "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS role"
    labelled = lookup_join(
        users, lookup_join(clustered, sizes, ["cluster"]), _POSITION_COLUMNS, "left"
    )
    return labelled.selectExpr(
        "user_id", role_expr, "cluster AS hotspot_id", "hotspot_size"
    )


def find_repeated_encounters(
    events: DataFrame, radius_km: float = 0.5, min_days: int = 2
) -> DataFrame:
    """Find user pairs observed within the radius in the same UTC clock hour on at least `min_days` days."""
    observations = filter_timed_events(
        with_actor(events).filter(is_valid_position())
    ).selectExpr("user_id", f"floor(moment / {HOUR}) AS hour", "lat", "lon")
    encounters_by_pair = _find_encounters(
        materialize(observations.distinct(), "sightings"), radius_km, min_days
    ).groupBy(*PAIR_KEYS)
    pairs = encounters_by_pair.agg(
        *aliased_exprs(hours="collect_set(hour)", closest_km="min(distance_km)")
    ).selectExpr(
        *PAIR_KEYS,
        "bigint(size(array_distinct(transform(hours, hour -> floor(hour / 24))))) AS days_met",
        "bigint(size(hours)) AS hours_met",
        "closest_km",
    )
    return flag_messaged_pairs(pairs.filter(f"days_met >= {min_days}"), events, "wrote")


def _index_user_hours(observations: DataFrame, min_days: int) -> DataFrame:
    """Return (user_id, hour, number, busy_users) for users observed on at least `min_days` days.

    Within each hour, high-volume users get a 1-based `number`, and `busy_users` is how many there
    are. Both columns are 0 for all other users.
    """
    is_high_volume = f"count > {math.isqrt(BLOCK_ROWS.of(observations.sparkSession))}"
    user_hours = (
        observations.groupBy("user_id", "hour")
        .count()
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY user_id ORDER BY floor(hour / 24)) AS day_no",
        )
        .selectExpr("*", "max(day_no) OVER (PARTITION BY user_id) AS days")
        .filter(f"days >= {min_days}")
    )
    high_volume_hours = user_hours.filter(is_high_volume).selectExpr(
        "user_id",
        "hour",
        "row_number() OVER (PARTITION BY hour ORDER BY user_id) AS number",
        "count(*) OVER (PARTITION BY hour) AS busy_users",
    )
    return high_volume_hours.union(
        user_hours.filter(f"NOT {is_high_volume}").selectExpr(
            "user_id", "hour", "0", "0L"
        )
    )


def _find_encounters(
    observations: DataFrame, radius_km: float, min_days: int
) -> DataFrame:
    """Return (user_left, user_right, hour, distance_km) for each pair of nearby observations of different users.

    A plain self-join would mostly compare a high-volume user's observations with each other, so the
    join key includes a bucket (`lane`). Regular users are in bucket 0, which every user probes. Two
    high-volume users match in the bucket for the most significant bit at which their `number` values
    differ, so each needs one bucket per bit.
    """

    def build_buckets_expr(bit_value: int) -> str:
        prefixes = "transform(sequence(0, length(bin(busy_users)) - 1), at -> 32L * shiftright(number, at) + at)"
        return f"transform(filter({prefixes}, prefix -> getbit(prefix, 5) = {bit_value}), prefix -> prefix | 32)"

    indexed = lookup_join(
        observations, _index_user_hours(observations, min_days), ["user_id", "hour"]
    )
    targets = indexed.selectExpr(
        *observations.columns,
        f"explode(if(number = 0, array(0L), {build_buckets_expr(0)})) AS lane",
    )
    queries = indexed.selectExpr(
        *observations.columns,
        "number > 0 AS is_busy",
        f"explode(array_append({build_buckets_expr(1)}, 0L)) AS lane",
    )
    nearby_pairs = join_within_radius(queries, targets, radius_km, on=["hour", "lane"])
    return nearby_pairs.filter(
        "is_busy_left OR user_id_left < user_id_right"
    ).selectExpr(
        "least(user_id_left, user_id_right) AS user_left",
        "greatest(user_id_left, user_id_right) AS user_right",
        "hour",
        "distance_km",
    )


def nearby_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the neighbours and non-contacts within 1 km of each user, an upper bound on suggestions."""
    return count_nearby_users(Dataset(spark, data_dir).events())


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbours, as a fallback when nobody is within the suggestion radius."""
    return find_nearest_users(Dataset(spark, data_dir).events())


def user_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by location to find dense areas that are not in any place list."""
    return find_hotspots(Dataset(spark, data_dir).events())


def repeated_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who were near each other in the same hour on multiple days and so may know each other."""
    return find_repeated_encounters(Dataset(spark, data_dir).events())
