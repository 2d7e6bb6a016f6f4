"""Predict the zones that each sender visits next.

People mostly return to places they know, so a zone's score is the number of the sender's own stays
there plus a prior worth a few stays. The prior is the distribution of all travellers' transitions
from the sender's current zone, smoothed by each destination's overall popularity.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import LAST_STORED_DAY, Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.extremes import min_per_key, top_n_per_key
from waypost.operators.joins import lookup_join
from waypost.operators.zone_map import ZoneMap
from waypost.plans.travel.tracks import Tracks, get_track_points
from waypost.storage.scratch import materialize

_PRIOR_STAYS = 3


def predict_next_zones(events: DataFrame, zones: ZoneMap, top_n: int = 3) -> DataFrame:
    """Return (user_id, current_zone, predicted_zones) per tracked sender, best first, excluding the current zone."""
    # Each window partition has at most one row per pair of zones, regardless of the sender's message volume.
    user_transitions = materialize(
        Tracks(events, zones)
        .arrivals()
        .groupBy("user_id", "from_zone", "zone_id")
        .agg(
            *aliased_exprs(
                stays="count(*)", latest="max(struct(date, message_id, zone_id))"
            )
        )
        .selectExpr("*", "max(latest) OVER (PARTITION BY user_id) AS now")
        .selectExpr(
            "* EXCEPT (latest, now)",
            "now.zone_id AS current_zone",
            "latest = now AS is_current",
        ),
        "habits",
    )
    senders = user_transitions.filter("is_current").select("user_id", "current_zone")
    prior_stays = lookup_join(
        senders,
        _compute_destination_prior(user_transitions, zones, top_n),
        ["current_zone"],
    )
    grouped_stays = (
        user_transitions.select(*prior_stays.columns)
        .union(prior_stays)
        .groupBy("user_id", "current_zone", "zone_id")
    )
    top_zones = top_n_per_key(
        grouped_stays.agg(F.expr("sum(stays) AS score")),
        ["user_id"],
        "score DESC, zone_id",
        top_n + 1,
    )
    ranked_zones_sql = "sort_array(collect_list(struct(rank, zone_id)) FILTER (WHERE zone_id != current_zone)).zone_id"
    return top_zones.groupBy("user_id", "current_zone").agg(
        F.expr(f"slice({ranked_zones_sql}, 1, {top_n}) AS predicted_zones")
    )


def _compute_destination_prior(
    user_transitions: DataFrame, zones: ZoneMap, top_n: int
) -> DataFrame:
    """Return prior pseudo-counts as (current_zone, zone_id, stays), for at least `top_n` other zones per origin.

    Counts travellers rather than moves, so that one highly mobile account cannot dominate the prior.
    """
    routes = user_transitions.filter("from_zone IS NOT NULL").groupBy(
        F.expr("from_zone AS current_zone"), "zone_id"
    )
    routes = routes.agg(F.expr("double(count(*)) AS weight"))
    by_destination = (
        routes.select("zone_id", "weight")
        .union(zones.places.selectExpr("id", "1D"))
        .groupBy("zone_id")
    )
    top_destinations = (
        by_destination.agg(F.expr("sum(weight) AS weight"))
        .orderBy(F.desc("weight"), "zone_id")
        .take(top_n + 1)
    )
    total_weight = sum(zone.weight for zone in top_destinations)
    smoothing_weights = F.map_from_arrays(
        F.lit([zone.zone_id for zone in top_destinations]).cast("array<string>"),
        F.lit([zone.weight / total_weight for zone in top_destinations]),
    )
    smoothed_routes = routes.union(
        zones.places.select("id", F.explode(smoothing_weights))
    )
    share_sql = "weight / sum(weight) OVER (PARTITION BY current_zone)"
    return smoothed_routes.selectExpr(
        "current_zone", "zone_id", f"{_PRIOR_STAYS} * {share_sql} AS stays"
    )


def with_next_zone(
    predictions: DataFrame,
    later_events: DataFrame,
    zones: ZoneMap,
    cutoff_date: dt.date,
) -> DataFrame:
    """Add `next_zone`: the first zone other than the current one that each sender messaged from after `cutoff_date`."""
    later_points = get_track_points(
        later_events.filter(F.col("date") > cutoff_date), zones
    )
    first_visits = min_per_key(
        later_points, ["user_id", "zone_id"], ["date", "message_id"]
    )
    first_two_zones = first_visits.groupBy("user_id").agg(
        F.expr(
            "slice(sort_array(collect_list(struct(date, message_id, zone_id))).zone_id, 1, 2) AS visited"
        )
    )
    next_zone_sql = "get(array_remove(visited, current_zone), 0) AS next_zone"
    return predictions.join(first_two_zones, "user_id", "left").selectExpr(
        *predictions.columns, next_zone_sql
    )


def next_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three destinations per sender, for preparing local content, and add the actual next zone."""
    dataset = Dataset(spark, data_dir)
    zones = dataset.zones()
    return with_next_zone(
        predict_next_zones(dataset.events(), zones),
        dataset.feed(),
        zones,
        LAST_STORED_DAY,
    )
