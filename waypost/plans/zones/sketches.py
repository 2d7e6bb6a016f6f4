"""Approximate aggregations per zone using fixed-size sketches.

Each task builds partial sketches and only those are shuffled, so the shuffle cost does not
depend on the number of events or on data skew across zones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.times import month_start
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import (
    filter_dated_events,
    filter_sent_messages,
    with_actor,
)
from waypost.storage.folders import overwrite
from waypost.storage.scratch import new_scratch_path

# 2**14 HyperLogLog buckets: at most 16 KiB per sketch and a standard error of 0.8%.
_USER_SKETCH_BITS = 14

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000

# Number of counters in the frequent-items sketch. The count error is at most 0.1% of all rows.
_SENDER_COUNTERS = 3_000


def build_daily_user_sketches(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Build one HyperLogLog sketch of active users per zone and date: (zone_id, date, sketch)."""
    user_events = zones.match(filter_dated_events(with_actor(events)))
    return user_events.groupBy("zone_id", "date").agg(
        F.expr(f"hll_sketch_agg(user_id, {_USER_SKETCH_BITS}) AS sketch")
    )


def estimate_period_users(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct users per zone by merging daily sketches."""
    periods_sql = "stack(3, 'week', trunc(date, 'week'), 'month', trunc(date, 'month'), 'all', NULL) AS (grain, period)"
    agg_exprs = aliased_exprs(
        period_start="coalesce(period, min(date))",
        user_estimate="hll_sketch_estimate(hll_union_agg(sketch))",
    )
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("zone_id", "grain", "period")
        .agg(*agg_exprs)
        .drop("period")
    )


def estimate_distance_quantiles(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each zone's event count, count over 50 km from the centre, and approximate p50, p90 and p99 distance."""
    agg_exprs = aliased_exprs(
        event_count="count(*)",
        beyond_50km="count_if(distance > 50)",
        km=f"percentile_approx(distance, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})",
    )
    per_zone = zones.match(events).groupBy("zone_id").agg(*agg_exprs)
    return per_zone.selectExpr(
        "* EXCEPT (km)", "km[0] AS p50_km", "km[1] AS p90_km", "km[2] AS p99_km"
    )


def find_heavy_senders(
    events: DataFrame, zones: ZoneMap, min_share: float = 0.015
) -> DataFrame:
    """Return the senders whose estimated share of a zone's monthly messages exceeds `min_share`."""
    top_k = min(int(2 / min_share), _SENDER_COUNTERS)
    agg_exprs = aliased_exprs(
        zone_messages="count(*)",
        leaders=f"approx_top_k(user_id, {top_k}, {_SENDER_COUNTERS})",
    )
    return (
        zones.match(filter_dated_events(filter_sent_messages(events)))
        .groupBy("zone_id", month_start())
        .agg(*agg_exprs)
        .selectExpr("*", "inline(leaders) AS (user_id, message_estimate)")
        .filter(f"message_estimate > {min_share}D * zone_messages")
        .select("zone_id", "month", "user_id", "zone_messages", "message_estimate")
    )


def zone_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per zone and period from stored daily sketches, without rescanning the events."""
    data = Dataset(spark, data_dir)
    sketches = overwrite(
        build_daily_user_sketches(data.events(), data.zones()),
        new_scratch_path(spark, "daily-user-sketches"),
    )
    return estimate_period_users(sketches)


def zone_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the distance to each zone's centre; large values suggest a city is missing from the list."""
    data = Dataset(spark, data_dir)
    return estimate_distance_quantiles(data.events(), data.zones())


def zone_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter senders per zone and month, which are often bots that inflate the zone mart."""
    data = Dataset(spark, data_dir)
    return find_heavy_senders(data.events(), data.zones())
