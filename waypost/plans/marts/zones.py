"""The zone mart: messages, reactions, subscriptions and users per zone, by week and by month.

Events are pre-aggregated per *cell*, a (month, week, zone) group. The date range and the city list bound
the number of cells, and the weekly and monthly window functions run over cells rather than raw events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.times import month_start, week_start
from waypost.operators.extremes import min_per_key, max_per_key
from waypost.operators.zone_map import ZoneMap
from waypost.plans.marts.job import MartJob
from waypost.plans.selections import filter_dated_events, filter_sent_messages
from waypost.storage.scratch import new_scratch_path

FOLDER = "mart_zones"

COUNTED_TYPES = ("message", "reaction", "subscription")
CELL_KEYS = ("month", "week", "zone_id")

# Deduplication order: for each message id, keep the row that sorts first by these columns.
PRECEDENCE_COLUMNS = {
    "distance": "double",
    "zone_id": "string",
    "date": "date",
    "event_type": "string",
    "message_from": "bigint",
}

_MEASURES = (*COUNTED_TYPES, "user")
COUNT_COLUMNS = ("events", *[f"{measure}s" for measure in _MEASURES])


def deduplicate_events(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return one geolocated event per message id across event types, as `message_id` plus `PRECEDENCE_COLUMNS`."""
    return min_per_key(zones.match(events), ["message_id"], list(PRECEDENCE_COLUMNS))


def get_last_sender_zones(deduplicated: DataFrame) -> DataFrame:
    """Return the date and zone of each sender's latest deduplicated event."""
    return max_per_key(
        deduplicated.filter("message_from IS NOT NULL"),
        ["message_from"],
        ["date", "message_id", "zone_id"],
    )


def aggregate_cell_counts(
    events: DataFrame, users: DataFrame, weight: str = "1"
) -> DataFrame:
    """Compute `COUNT_COLUMNS` per cell from `events` and `users` (one row per user), both with date and zone.

    Each row contributes `weight` to the counts; a negative weight retracts a row.
    """
    weighted_rows = events.selectExpr(
        "date", "zone_id", "event_type", "false AS is_user", f"{weight} AS weight"
    ).union(users.selectExpr("date", "zone_id", "NULL", "true", weight))
    conditions = [
        "NOT is_user",
        *[f"event_type = '{name}'" for name in COUNTED_TYPES],
        "is_user",
    ]
    count_exprs = {
        name: f"sum(if({condition}, weight, 0))"
        for name, condition in zip(COUNT_COLUMNS, conditions)
    }
    return weighted_rows.groupBy(month_start(), week_start(), "zone_id").agg(
        *aliased_exprs(**count_exprs)
    )


def with_period_totals(cells: DataFrame, users_shown: str = "true") -> DataFrame:
    """Return each cell with its zone's weekly and monthly totals. Weekly totals span month boundaries.

    The user totals are null in cells that do not match the SQL condition `users_shown`.
    """
    total_exprs = [
        f"if({users_shown if measure == 'user' else 'true'},"
        f" sum({measure}s) OVER (PARTITION BY zone_id, {period}), NULL) AS {period}_{measure}"
        for period in ("week", "month")
        for measure in _MEASURES
    ]
    return cells.repartition("zone_id").selectExpr(*CELL_KEYS, *total_exprs)


def build_mart_from_cells(cells: DataFrame) -> DataFrame:
    """Build the zone mart from cell counts. User totals appear only in dated cells where a sender was last seen."""
    return with_period_totals(cells, users_shown="users > 0 AND month IS NOT NULL")


def build_zone_mart(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Build the zone mart, deduplicating events by message id and counting senders where they were last seen."""
    deduplicated = deduplicate_events(events, zones)
    return build_mart_from_cells(
        aggregate_cell_counts(deduplicated, get_last_sender_zones(deduplicated))
    )


def build_all_events_zone_mart(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Build a zone mart from dated events without deduplication, counting senders at their first message.

    Reactions carry the id of their target message, so the standard mart drops most of them as duplicates.
    """
    zoned_events = zones.match(filter_dated_events(events))
    registrations = min_per_key(
        filter_sent_messages(zoned_events),
        ["user_id"],
        ["date", "message_id", "zone_id"],
    )
    return with_period_totals(aggregate_cell_counts(zoned_events, registrations))


write_zone_mart = MartJob(build_zone_mart)
write_all_events_zone_mart = MartJob(build_all_events_zone_mart)


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return event and user counts per zone by week and month, for regional dashboards."""
    dataset = Dataset(spark, data_dir)
    return write_zone_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        f"{new_scratch_path(spark, 'marts')}/{FOLDER}",
    )


def zone_mart_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the zone mart without deduplication, for accurate reaction, subscription and new user counts."""
    dataset = Dataset(spark, data_dir)
    return write_all_events_zone_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        new_scratch_path(spark, "all-events-mart"),
    )


def event_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocated events enriched with zone, distance, week and month, for ad-hoc regional analysis."""
    dataset = Dataset(spark, data_dir)
    columns = [
        "date",
        "event_type",
        "message_id",
        "message_from",
        F.expr("`user` AS user_id"),
        "zone_id",
        "distance",
    ]
    return (
        dataset.zones()
        .match(dataset.events())
        .select(month_start(), week_start(), *columns)
    )


def zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that the zone mart counts, deduplicated by message id, with their zone, week and month."""
    dataset = Dataset(spark, data_dir)
    deduplicated = min_per_key(
        dataset.zones().match(dataset.events()),
        ["message_id"],
        [*PRECEDENCE_COLUMNS, "`user`"],
    )
    return deduplicated.select(
        month_start(),
        week_start(),
        "date",
        "user",
        "event_type",
        "message_from",
        "zone_id",
    )


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest city per message id across event types. Invalid positions (null distance) take precedence."""
    dataset = Dataset(spark, data_dir)
    zoned_events = dataset.zones().annotate_or_first(dataset.events())
    nearest = min_per_key(zoned_events, ["message_id"], ["distance", "zone_id", "city"])
    return nearest.selectExpr("message_id", "zone_id AS city_id", "city", "distance")


def zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the zone mart's event counts, skipping the per-sender aggregation."""
    dataset = Dataset(spark, data_dir)
    deduplicated = deduplicate_events(dataset.events(), dataset.zones())
    return with_period_totals(
        aggregate_cell_counts(deduplicated, users=deduplicated.filter("false"))
    ).drop("week_user", "month_user")


def zone_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the senders last seen in each zone, by week and month."""
    dataset = Dataset(spark, data_dir)
    deduplicated = deduplicate_events(dataset.events(), dataset.zones())
    cells = aggregate_cell_counts(
        events=deduplicated.filter("false"), users=get_last_sender_zones(deduplicated)
    )
    return with_period_totals(cells).select(*CELL_KEYS, "week_user", "month_user")
