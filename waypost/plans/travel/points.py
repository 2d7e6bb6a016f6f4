"""Point-to-point movement, ordered by device timestamp.

A user's *points* are the distinct timestamps and positions of their events, sorted by time, then position.
A *hop* connects two consecutive points.
"""

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import (
    to_cartesian,
    to_lat_lon,
    haversine_km,
    is_valid_position,
)
from waypost.functions.times import DAY, HOUR, parse_utc_timestamp
from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap, nullify_invalid_coordinates
from waypost.plans.selections import filter_timed_events, with_actor

# A mean of unit vectors with a norm below this is floating-point noise and has no defined direction.
_ZERO_VECTOR_TOLERANCE = 1e-14


def _build_event_time_order(events: DataFrame, *tiebreakers: str) -> Sequences:
    """Fit a per-actor ordering by device time. No time filter is applied, so only sampled timestamps are parsed."""
    return Sequences.fit(
        with_actor(events).withColumn("moment", parse_utc_timestamp()),
        "user_id",
        ["moment", *tiebreakers],
    )


def _compute_hops(events: DataFrame, **extra_scans: dict[str, str]) -> DataFrame:
    """Return each point with the previous point (`before`), the distance from it (`hop_km`) and any `extra_scans`."""
    points = filter_timed_events(with_actor(events).filter(is_valid_position())).select(
        "user_id", "moment", "lat", "lon"
    )
    order = _build_event_time_order(events, "lat", "lon")
    distinct_points = order.spread(points).distinct().select("*", *to_cartesian())
    with_previous = order.scan(
        distinct_points, previous={"before": "struct(moment, lat, lon)"}, **extra_scans
    )
    return with_previous.withColumn(
        "hop_km", haversine_km("before.lat", "before.lon", "lat", "lon")
    )


def measure_mobility(events: DataFrame) -> DataFrame:
    """Compute each user's point count, total distance, longest hop and radius of gyration.

    The radius is the root mean square distance of the points from their spherical centroid. It
    is null when their unit vectors cancel out and the centroid is undefined.
    """
    centre_lat, centre_lon = to_lat_lon("sum_x", "sum_y", "sum_z")
    points = (
        _compute_hops(events, overall={"sum_x": "x", "sum_y": "y", "sum_z": "z"})
        .withColumns({"centre_lat": centre_lat, "centre_lon": centre_lon})
        .withColumn(
            "off_centre_km", haversine_km("lat", "lon", "centre_lat", "centre_lon")
        )
    )
    gyration_sql = f"""CASE
        WHEN min(lat) = max(lat) AND min(lon) = max(lon) THEN 0D
        WHEN max(hypot(hypot(sum_x, sum_y), sum_z)) > {_ZERO_VECTOR_TOLERANCE} * count(*) THEN sqrt(avg(pow(off_centre_km, 2)))
    END"""
    return points.groupBy("user_id").agg(
        *aliased_exprs(
            points="count(*)",
            total_km="coalesce(sum(hop_km), 0D)",
            longest_hop_km="coalesce(max(hop_km), 0D)",
            gyration_km=gyration_sql,
        )
    )


def find_impossible_hops(
    events: DataFrame, min_km: float = 50.0, max_kmh: float = 1000.0
) -> DataFrame:
    """Find hops over `min_km` that have zero duration or exceed `max_kmh`, with their index among the user's hops."""
    hops = _compute_hops(events, running={"point_no": "1"}).selectExpr(
        "user_id",
        "point_no - 1 AS hop_no",
        "timestamp_seconds(before.moment) AS from_time",
        "timestamp_seconds(moment) AS to_time",
        "hop_km AS distance_km",
        f"try_divide(hop_km * {HOUR}, moment - before.moment) AS speed_kmh",
    )
    return hops.filter(
        f"distance_km > {min_km} AND coalesce(speed_kmh > {max_kmh}, true)"
    )


def impute_locations(
    events: DataFrame, zones: ZoneMap, max_gap_seconds: int = DAY
) -> DataFrame:
    """Return unlocated events with a position and zone imputed from the user's geolocated event nearest in time.

    The donor event must be within `max_gap_seconds` in either direction; ties go to the earlier event, then
    to the lowest coordinates. If there is no donor, the position, zone and `gap_seconds` are null.
    """
    timed_events = nullify_invalid_coordinates(
        filter_timed_events(with_actor(events))
    ).select("user_id", "moment", "message_id", "lat", "lon")
    order = _build_event_time_order(events)
    by_timestamp = order.spread(timed_events.drop("message_id")).groupBy(
        *order.parts, "moment"
    )
    by_timestamp = by_timestamp.agg(
        *aliased_exprs(
            own="min(struct(moment, lat, lon)) FILTER (WHERE lat IS NOT NULL)",
            is_wanted="bool_or(lat IS NULL)",
        )
    )
    candidate_template = "if(abs({0}.moment - moment) <= {1}, struct(abs({0}.moment - moment) AS gap, {0} AS point), NULL)"
    candidates_sql = ", ".join(
        candidate_template.format(name, max_gap_seconds)
        for name in ("own", "before", "after")
    )
    donors = (
        order.scan(by_timestamp, previous={"before": "own"}, following={"after": "own"})
        .filter("is_wanted")
        .selectExpr("user_id", "moment", f"least({candidates_sql}).point AS donor")
        .selectExpr(
            "user_id",
            "moment",
            "donor.lat",
            "donor.lon",
            "donor.moment - moment AS gap_seconds",
        )
    )
    imputed_events = (
        timed_events.filter("lat IS NULL")
        .drop("lat", "lon")
        .join(zones.annotate(donors), ["user_id", "moment"], "left")
    )
    return imputed_events.selectExpr(
        "user_id",
        "message_id",
        "timestamp_seconds(moment) AS event_time",
        "lat",
        "lon",
        "zone_id",
        "gap_seconds",
    )


def user_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distance travelled and radius of gyration per user, for distinguishing low- from high-mobility users."""
    return measure_mobility(Dataset(spark, data_dir).events())


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hops too fast for air travel, which suggest spoofed locations or one account on multiple devices."""
    return find_impossible_hops(Dataset(spark, data_dir).events())


def fill_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing event positions from the same user's geolocated events within one day."""
    dataset = Dataset(spark, data_dir)
    return impute_locations(dataset.events(), dataset.zones())
