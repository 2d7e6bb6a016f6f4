"""Data quality checks for issues in the event store and the feed that would distort the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import is_valid_position
from waypost.functions.times import DAY, HOUR, MINUTE, parse_utc_timestamp, to_utc_date
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import filter_messages
from waypost.sources.events import fingerprint
from waypost.storage.scratch import materialize

_QUALITY_CHECKS = {
    "no_actor": "actor IS NULL",
    "no_message_id": "message_id IS NULL",
    "no_coordinates": "lat IS NULL OR lon IS NULL",
    "bad_coordinates": "lat IS NOT NULL AND lon IS NOT NULL AND NOT located",
    "no_datetime": "datetime IS NULL",
    "bad_datetime": "datetime IS NOT NULL AND moment IS NULL",
    "other_day": "device_day != date",
}

_DELAY_BUCKETS = {
    "no_time": "delay IS NULL",
    "from_future": "delay < 0",
    "within_minute": f"delay >= 0 AND delay <= {MINUTE}",
    "within_hour": f"delay > {MINUTE} AND delay <= {HOUR}",
    "within_two_days": f"delay > {HOUR} AND delay <= {2 * DAY}",
    "later": f"delay > {2 * DAY}",
}


def build_quality_report(events: DataFrame) -> DataFrame:
    """Count total rows, duplicate rows and failures of each quality check, per date and event type."""
    enriched = events.withColumns(
        {
            "located": is_valid_position(),
            "moment": parse_utc_timestamp(),
            "digest": fingerprint(),
        }
    )
    return (
        enriched.withColumn("device_day", to_utc_date())
        .groupBy("date", "event_type")
        .agg(
            *aliased_exprs(
                row_count="count(*)", repeated_rows="count(*) - count(DISTINCT digest)"
            ),
            *aliased_exprs(
                **{
                    check: f"count_if({condition})"
                    for check, condition in _QUALITY_CHECKS.items()
                }
            ),
        )
    )


def find_message_id_conflicts(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return duplicate message ids with the number of distinct senders, dates and zones for each.

    `kind` is 'reused' if the senders differ, 'copy' if all rows are identical, and otherwise 'resent'.
    A first pass reads only the ids to find the few duplicates; only their rows are then analysed in full.
    """
    messages_with_id = filter_messages(events).filter("message_id IS NOT NULL")
    duplicate_ids = materialize(
        messages_with_id.groupBy("message_id")
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated-ids",
    )
    fingerprinted = messages_with_id.select(
        "message_id",
        "message_from",
        "date",
        "lat",
        "lon",
        fingerprint().alias("digest"),
    )
    kind_expr = """CASE
        WHEN min(message_from) < max(message_from) THEN 'reused'
        WHEN min(digest) = max(digest) THEN 'copy'
        ELSE 'resent'
    END"""
    return (
        zones.annotate(fingerprinted.join(duplicate_ids, "message_id", "left_semi"))
        .groupBy("message_id")
        .agg(
            *aliased_exprs(
                row_count="count(*)",
                senders="count(DISTINCT message_from)",
                dates="count(DISTINCT date)",
                zones="count(DISTINCT zone_id)",
                kind=kind_expr,
            )
        )
    )


def fix_swapped_coordinates(
    events: DataFrame, zones: ZoneMap, max_distance_km: float = 100.0
) -> DataFrame:
    """Swap lat and lon in events with an invalid position and return those now within `max_distance_km` of a city."""
    swapped = events.filter(~is_valid_position()).withColumns(
        {"lat": F.col("lon"), "lon": F.col("lat")}
    )
    return zones.match(swapped).filter(F.col("distance") <= max_distance_km)


def report_lateness(feed: DataFrame) -> DataFrame:
    """Count deliveries per UTC arrival date and event type, bucketed by the delay from device time to arrival."""
    arrivals = feed.withColumns(
        {"moment": parse_utc_timestamp(), "arrival": F.unix_seconds("arrived_at")}
    )
    delays = arrivals.selectExpr(
        "*", "(unix_micros(arrived_at) - moment * 1000000) / 1e6 AS delay"
    )
    bucket_exprs = {
        bucket: f"count_if({condition})" for bucket, condition in _DELAY_BUCKETS.items()
    }
    by_day = delays.groupBy(to_utc_date("arrival").alias("arrival_day"), "event_type")
    return by_day.agg(*aliased_exprs(deliveries="count(*)", **bucket_exprs))


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of duplicates and of missing or malformed values, to catch a broken producer early."""
    return build_quality_report(Dataset(spark, data_dir).events())


def message_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate message ids, classified by cause, to show what deduplicating by id discards."""
    dataset = Dataset(spark, data_dir)
    return find_message_id_conflicts(dataset.events(), dataset.zones())


def swapped_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events delivered with latitude and longitude swapped, with their corrected position and zone."""
    dataset = Dataset(spark, data_dir)
    corrected = fix_swapped_coordinates(dataset.events(), dataset.zones())
    return corrected.selectExpr(
        "event_type", "date", "message_id", "actor AS user_id", "lat", "lon", "zone_id"
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delays, to show how much late data the live counts miss until the batch refresh."""
    return report_lateness(Dataset(spark, data_dir).feed())
