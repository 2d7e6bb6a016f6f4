"""Message flows between zones. A message has only the sender's location, so the recipient's must be looked up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.times import month_start
from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import filter_dated_events, filter_sent_messages


def count_message_flows(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count messages and distinct user pairs per month, sender zone and recipient zone.

    A recipient's zone comes from the last message they sent strictly earlier, with no lookback limit;
    `to_zone` is null if there is none. This as-of join merges each user's sent and received messages
    into one timeline, newest first, and fills each received row's `to_zone` from the next sent row.
    """
    sent = filter_dated_events(filter_sent_messages(events)).filter(
        "message_id IS NOT NULL"
    )
    sequences = Sequences.fit(
        _build_timelines(sent), "user_id", ["day_back", "id_back"]
    ).then_by("is_received", "zone_id")
    timelines = _build_timelines(zones.match(sent)).select(
        "user_id", *sequences.order, *sequences.tie_break, "message_from"
    )
    return (
        sequences.scan(
            sequences.spread_counted(timelines),
            following={"to_zone": "if(is_received, NULL, zone_id)"},
        )
        .filter("is_received")
        .groupBy(
            month_start("date_from_unix_date(-day_back)"),
            F.expr("zone_id AS from_zone"),
            "to_zone",
        )
        .agg(
            *aliased_exprs(
                messages="sum(count)",
                user_pairs="count(DISTINCT message_from, user_id)",
            )
        )
    )


def _build_timelines(messages: DataFrame) -> DataFrame:
    """Unpivot each message into sender and recipient rows keyed by `user_id`, with newest-first sort keys."""
    return messages.selectExpr(
        "* EXCEPT (user_id)",
        "-unix_date(date) AS day_back",
        "~message_id AS id_back",
        "stack(2, message_from, false, message_to, true) AS (user_id, is_received)",
    ).filter("user_id IS NOT NULL")


def zone_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly message flows between zones, using the recipient's last known zone as of each message."""
    data = Dataset(spark, data_dir)
    return count_message_flows(data.events(), data.zones())
