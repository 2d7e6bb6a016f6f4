"""Segment users by mobility pattern.

Segmentation uses rules over a few features of each sender's stays rather than clustering, so labels
are stable across runs and every row includes the features that explain its label.
"""

from pyspark.sql import DataFrame, SparkSession

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import haversine_km
from waypost.operators.zone_map import ZoneMap
from waypost.plans.travel.tracks import Tracks

# Zones whose centres are at most this far from the base zone's are within commuting range.
COMMUTING_KM = 100

# Minimum length of stay for a zone to count as a residence.
RESIDENCE_DAYS = 28

# The first matching rule assigns the segment. A single trip may be a location error, so trip rules need at least two.
SEGMENT_RULES = {
    "erratic": "far_trips >= 10 AND far_trips > tracked_days",
    "passing": "tracked_days < 7",
    "relocating": "has_relocated",
    "commuting": "near_trips >= 2 AND near_trips >= far_trips",
    "travelling": "far_trips >= 2",
    "settled": "true",
}


def build_mobility_features(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute each tracked sender's base zone (where they spent the most days) and mobility features.

    `near_trips` and `far_trips` count stays in other zones within and beyond commuting range.
    `has_relocated` is true if the track starts in one residence and ends in another, and the last
    residence-length stay in the first precedes the first such stay in the second.
    """
    residence_filter = f"FILTER (WHERE days >= {RESIDENCE_DAYS})"
    user_zone_stats = (
        Tracks(events, zones)
        .stays()
        .groupBy("user_id", "zone_id")
        .agg(
            *aliased_exprs(
                stays="count(*)",
                days="sum(days)",
                first_stay="min(struct(date, message_id, zone_id))",
                last_stay="max(struct(date, message_id, zone_id))",
                first_lived=f"min(date) {residence_filter}",
                last_lived=f"max(date) {residence_filter}",
            )
        )
        .join(zones.places.selectExpr("id AS zone_id", "lat", "lon"), "zone_id")
        .selectExpr(
            "*",
            "min(struct(-days, -stays, zone_id, lat, lon)) OVER (PARTITION BY user_id) AS base",
        )
        .withColumn("km", haversine_km("lat", "lon", "base.lat", "base.lon"))
    )
    return user_zone_stats.groupBy(
        "user_id", *aliased_exprs(base_zone="base.zone_id")
    ).agg(
        *aliased_exprs(
            tracked_days="sum(days)",
            zones_visited="count(*)",
            near_trips=f"sum(if(zone_id != base.zone_id AND km <= {COMMUTING_KM}, stays, 0))",
            far_trips=f"sum(if(km > {COMMUTING_KM}, stays, 0))",
            farthest_km="max(km)",
            share_away="coalesce(1 - try_divide(max(days), sum(days)), 0)",
            has_relocated="coalesce(min_by(last_lived, first_stay) < max_by(first_lived, last_stay), false)",
        )
    )


def segment_users_by_mobility(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the output of `build_mobility_features` with each sender's `segment`, assigned by `SEGMENT_RULES`."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in SEGMENT_RULES.items()
    )
    return build_mobility_features(events, zones).selectExpr(
        "user_id", f"CASE {when_clauses} END AS segment", "* EXCEPT (user_id)"
    )


def mobility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label senders as settled, commuting, travelling, relocating, passing or erratic, with the underlying features."""
    dataset = Dataset(spark, data_dir)
    return segment_users_by_mobility(dataset.events(), dataset.zones())
