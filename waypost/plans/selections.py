"""Common filters on flattened events, shared across plans."""

from pyspark.sql import DataFrame

from waypost.functions.columns import evaluate_once
from waypost.functions.times import parse_utc_timestamp


def filter_messages(events: DataFrame) -> DataFrame:
    """Keep events whose type is exactly 'message'."""
    return events.filter("event_type = 'message'")


def filter_sent_messages(events: DataFrame) -> DataFrame:
    """Keep messages with a non-null sender and add the sender as `user_id`."""
    return (
        filter_messages(events)
        .filter("message_from IS NOT NULL")
        .selectExpr("*", "message_from AS user_id")
    )


def with_actor(events: DataFrame) -> DataFrame:
    """Keep events of any type with a non-null actor and add the actor as `user_id`."""
    return events.filter("actor IS NOT NULL").selectExpr("*", "actor AS user_id")


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `date`."""
    return events.filter("date IS NOT NULL")


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid device timestamp and add the parsed value as `moment`."""
    return events.withColumn("moment", evaluate_once(parse_utc_timestamp())).filter(
        "moment IS NOT NULL"
    )
