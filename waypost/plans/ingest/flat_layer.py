"""Flat, typed views of the nested events, and a validated layer that quarantines invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.geo import is_valid_position
from waypost.functions.times import parse_utc_timestamp
from waypost.plans.selections import filter_sent_messages
from waypost.sources.events import read_events, require_event_schema
from waypost.storage.folders import overwrite
from waypost.storage.scratch import new_scratch_path

_STATUS_SQL = """CASE
    WHEN coalesce(event_type, '') = '' THEN 'no_type'
    WHEN date IS NULL THEN 'no_date'
    WHEN actor IS NULL THEN 'no_actor'
    WHEN NOT located AND coalesce(lat, lon) IS NOT NULL THEN 'bad_coordinates'
    ELSE 'ok'
END"""

# Quarantined rows keep these raw values so that validation failures can be debugged.
_RAW_VALUE_COLUMNS = ("datetime", "lat", "lon")

_RADIAN_EXPRESSIONS = ("radians(lat) AS msg_lat_rad", "radians(lon) AS msg_lng_rad")


def validate_events(events: DataFrame) -> DataFrame:
    """Return each event with a typed timestamp and coordinates, and a `status` of 'ok' or its first failed check."""
    typed = events.withColumns(
        {
            "located": is_valid_position(),
            "event_time": F.timestamp_seconds(parse_utc_timestamp()),
        }
    )
    return typed.selectExpr(
        "event_type",
        "date",
        "message_id",
        "message_from",
        "message_to",
        "`user` AS user_id",
        "subscription_channel",
        "event_time",
        "if(located, radians(lat), NULL) AS lat_rad",
        "if(located, radians(lon), NULL) AS lng_rad",
        f"{_STATUS_SQL} AS status",
        *_RAW_VALUE_COLUMNS,
    )


def write_flat_layer(
    spark: SparkSession, events_path: str, layer_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid events to `layer_path`, partitioned by event_type, and invalid events to `quarantine_path`.

    Fails before writing if the input does not match the declared schema. Returns the union of both outputs.
    """
    require_event_schema(spark, events_path)
    validated = validate_events(read_events(spark, events_path))
    accepted = overwrite(
        validated.filter("status = 'ok'").drop(*_RAW_VALUE_COLUMNS),
        layer_path,
        ["event_type"],
    )
    quarantined = overwrite(validated.filter("status != 'ok'"), quarantine_path)
    return accepted.union(quarantined.drop(*_RAW_VALUE_COLUMNS))


def flat_event_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flat, typed copy of the events with invalid rows quarantined, so that consumers can skip validation."""
    root = new_scratch_path(spark, "flat-layer")
    return write_flat_layer(
        spark,
        Dataset(spark, data_dir).events_path,
        f"{root}/events",
        f"{root}/quarantine",
    )


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events without validation, with the payload ids flattened into columns."""
    events = Dataset(spark, data_dir).events()
    return events.selectExpr(
        "date",
        "event_type",
        "`user` AS user_id",
        "subscription_channel",
        "message_id",
        "message_from AS user_msg_from",
        "message_to AS user_msg_to",
        "lat",
        "lon",
    )


def message_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have a sender, with coordinates in radians. Reads only the message partition."""
    sent_messages = filter_sent_messages(Dataset(spark, data_dir).events())
    return sent_messages.selectExpr(
        "message_id", "user_id", "date", "datetime", *_RADIAN_EXPRESSIONS
    )


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events of any type that have a valid position, with coordinates in radians."""
    located = Dataset(spark, data_dir).events().filter(is_valid_position())
    return located.selectExpr(
        "date",
        "`user`",
        "event_type",
        "message_id",
        "message_from",
        *_RADIAN_EXPRESSIONS,
    )
