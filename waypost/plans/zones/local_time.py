"""Local time of events, using either the nearest city's time zone or time zone boundary polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs, evaluate_once
from waypost.functions.geo import is_valid_position
from waypost.functions.times import (
    DAY,
    HOUR,
    to_local_timestamp,
    parse_utc_timestamp,
    to_utc_date,
    to_utc_ntz,
)
from waypost.operators.extremes import max_per_key
from waypost.operators.polygons import with_enclosing_area
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import (
    filter_sent_messages,
    filter_timed_events,
    with_actor,
)

_HOUR_OF_DAY_SQL = f"int(pmod(local_moment, {DAY}) DIV {HOUR})"
_IS_NIGHT_SQL = f"{_HOUR_OF_DAY_SQL} NOT BETWEEN 6 AND 19"
_IS_WORK_HOURS_SQL = f"{_HOUR_OF_DAY_SQL} BETWEEN 9 AND 16 AND weekday(local_date) < 5"

# Maximum number of time zones inlined as literals; the rest use a slower fallback with the same result.
_MAX_LITERAL_TIMEZONES = 32


def _with_local_time(df: DataFrame, tz_lookup: DataFrame) -> DataFrame:
    """Add `local_moment`, `local_date` and `local_time` to rows with a `moment` and a `known_tz` from `tz_lookup`."""
    tz_names = sorted(
        name
        for (name,) in tz_lookup.select("known_tz")
        .dropna()
        .distinct()
        .take(_MAX_LITERAL_TIMEZONES)
    )
    localized = df.withColumn("local_moment", to_local_timestamp("known_tz", tz_names))
    return localized.withColumns(
        {
            "local_date": to_utc_date("local_moment"),
            "local_time": to_utc_ntz("local_moment"),
        }
    )


def convert_to_local_time(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add the local date and time, keeping only events with a valid location and time in zones with a `known_tz`."""
    return _with_local_time(
        filter_timed_events(zones.match(events).filter("known_tz IS NOT NULL")),
        zones.places,
    )


def get_last_local_times(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the UTC and local time of each sender's latest located message.

    The local time is null if the time zone is unknown.
    """
    candidates = filter_timed_events(
        filter_sent_messages(events).filter(is_valid_position())
    )
    latest = zones.match(
        max_per_key(candidates, ["user_id"], ["moment", "message_id", "lat", "lon"])
    )
    return _with_local_time(latest, zones.places).selectExpr(
        "user_id",
        "zone_id",
        "timestamp_seconds(moment) AS time",
        "tz AS timezone",
        "local_time",
    )


def locate_in_timezones(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Return every located event with its enclosing time zone area and its local time in that area."""
    points = events.filter(is_valid_position()).select(
        "message_id",
        F.expr("actor AS user_id"),
        "lat",
        "lon",
        parse_utc_timestamp().alias("moment"),
    )
    localized = _with_local_time(with_enclosing_area(points, areas), areas)
    return localized.select(
        "message_id", "user_id", "lat", "lon", "area_id", "tz", "local_time"
    )


def compare_timezones(events: DataFrame, zones: ZoneMap, areas: DataFrame) -> DataFrame:
    """Count events whose polygon time zone differs from their city's, per zone and polygon time zone.

    `share` is the fraction of the zone's events. Events outside all polygons count toward the zone's
    total only. `city_tz` is null for a city without a time zone.
    """
    zoned_events = zones.match(events).selectExpr(
        "zone_id", "tz AS city_tz", "lat", "lon"
    )
    return (
        with_enclosing_area(zoned_events, areas)
        .groupBy("zone_id", "city_tz", F.expr("tz AS border_tz"))
        .agg(F.expr("count(*) AS event_count"))
        .selectExpr(
            "*", "event_count / sum(event_count) OVER (PARTITION BY zone_id) AS share"
        )
        .filter("border_tz IS NOT NULL AND NOT border_tz <=> city_tz")
    )


def profile_local_hours(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute event count, user count and share of the zone's events per local weekday (1 is Monday) and hour."""
    return (
        convert_to_local_time(events, zones)
        .groupBy(
            "zone_id",
            *aliased_exprs(weekday="weekday(local_date) + 1", hour=_HOUR_OF_DAY_SQL),
        )
        .agg(*aliased_exprs(event_count="count(*)", user_count="count(DISTINCT actor)"))
        .selectExpr(
            "*", "event_count / sum(event_count) OVER (PARTITION BY zone_id) AS share"
        )
    )


def find_night_and_work_zones(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the zones where each user spent the most nights and working days: (user_id, night_zone, work_zone).

    Night hours are 20:00 to 05:59. Work hours are 09:00 to 16:59, Monday to Friday. Both use local time.
    A zone is null if the user has no events during those hours.
    """
    shift_expr = F.expr(
        f"CASE WHEN {_IS_NIGHT_SQL} THEN 'night' WHEN {_IS_WORK_HOURS_SQL} THEN 'work' END"
    )
    shift_events = convert_to_local_time(with_actor(events), zones).withColumn(
        "shift", evaluate_once(shift_expr)
    )
    top_zone_sql = "min_by(zone_id, struct(-days, zone_id)) FILTER (WHERE shift = '{}')"
    return (
        shift_events.filter("shift IS NOT NULL")
        .groupBy("user_id", "shift", "zone_id")
        .agg(F.expr("count(DISTINCT local_date) AS days"))
        .groupBy("user_id")
        .agg(
            *aliased_exprs(
                night_zone=top_zone_sql.format("night"),
                work_zone=top_zone_sql.format("work"),
            )
        )
    )


def count_commuters(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count users per (night_zone, work_zone) pair and compute their share of the night zone's users."""
    flows = (
        find_night_and_work_zones(events, zones)
        .dropna()
        .groupBy("night_zone", "work_zone")
    )
    return flows.agg(F.expr("count(*) AS user_count")).selectExpr(
        "*", "user_count / sum(user_count) OVER (PARTITION BY night_zone) AS share"
    )


def user_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local time of each sender's latest message, for contacting users at an appropriate hour."""
    data = Dataset(spark, data_dir)
    return get_last_local_times(data.events(), data.zones_with_timezones())


def event_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's local time by point-in-polygon lookup, which stays accurate far from any listed city."""
    data = Dataset(spark, data_dir)
    return locate_in_timezones(data.events(), data.timezone_areas())


def timezone_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report manually maintained city time zones that conflict with the boundary polygons and need correcting."""
    data = Dataset(spark, data_dir)
    return compare_timezones(
        data.events(), data.zones_with_timezones(), data.timezone_areas()
    )


def zone_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's activity by local weekday and hour, for planning campaigns and maintenance."""
    data = Dataset(spark, data_dir)
    return profile_local_hours(data.events(), data.zones_with_timezones())


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts from night zone to work zone, for identifying zones linked by commuting."""
    data = Dataset(spark, data_dir)
    return count_commuters(data.events(), data.zones_with_timezones())
