"""Derive user positions, channel memberships, message contacts and friend suggestions from events."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.extremes import max_per_key
from waypost.operators.joins import lookup_join
from waypost.operators.proximity import join_within_radius
from waypost.operators.sets import explode_item_pairs
from waypost.operators.zone_map import ZoneMap, nullify_invalid_coordinates
from waypost.plans.selections import filter_messages, filter_sent_messages
from waypost.settings import SMALL_SET
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Users are suggested to each other only if their latest positions are at most this far apart.
SUGGESTION_RADIUS_KM = 1.0

PAIR_KEYS = ["user_left", "user_right"]

# Sort key for a sender's messages: the maximum is the latest message.
RECENCY_COLUMNS = ("date", "message_id", "lat", "lon")


def last_messages(events: DataFrame) -> DataFrame:
    """Return `user_id` and `RECENCY_COLUMNS` for each sender's latest message, with invalid coordinates set to null."""
    return max_per_key(
        nullify_invalid_coordinates(filter_sent_messages(events)),
        ["user_id"],
        RECENCY_COLUMNS,
    )


def positions(events: DataFrame) -> DataFrame:
    """Return (user_id, lat, lon) for senders whose latest message is geolocated, with no fallback to earlier ones."""
    return (
        last_messages(events).filter("lat IS NOT NULL").select("user_id", "lat", "lon")
    )


def get_channel_joins(events: DataFrame) -> DataFrame:
    """Return one (user_id, channel_id, date) row per event of any type with a non-null user and channel."""
    join_events = events.filter(
        "`user` IS NOT NULL AND subscription_channel IS NOT NULL"
    )
    return join_events.selectExpr(
        "`user` AS user_id", "subscription_channel AS channel_id", "date"
    )


def memberships(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, channel_id) pairs."""
    return get_channel_joins(events).select("user_id", "channel_id").distinct()


def count_membership_joins(events: DataFrame) -> DataFrame:
    """Count join events per (user_id, channel_id) as `times_joined`."""
    return (
        get_channel_joins(events)
        .groupBy("user_id", "channel_id")
        .agg(F.expr("count(*) AS times_joined"))
    )


def filter_addressed_messages(events: DataFrame) -> DataFrame:
    """Keep messages with both a sender and a recipient."""
    return filter_messages(events).filter(
        "message_from IS NOT NULL AND message_to IS NOT NULL"
    )


def get_messaged_pairs(events: DataFrame) -> DataFrame:
    """The distinct pairs with a message between them in either direction, with user_left < user_right."""
    non_self_messages = filter_addressed_messages(events).filter(
        "message_from != message_to"
    )
    return non_self_messages.selectExpr(
        "least(message_from, message_to) AS user_left",
        "greatest(message_from, message_to) AS user_right",
    ).distinct()


def flag_messaged_pairs(
    pairs: DataFrame, events: DataFrame, flag_column: str
) -> DataFrame:
    """Add the boolean column `flag` to pairs with user_left < user_right: whether either wrote to the other."""
    return pairs.join(
        get_messaged_pairs(events).withColumn(flag_column, F.lit(True)),
        PAIR_KEYS,
        "left",
    ).fillna(False, flag_column)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: unchanged, and with its `_left` and `_right` columns swapped."""
    opposite_side = {"left": "right", "right": "left"}
    name_parts = [name.rpartition("_") for name in pairs.columns]
    swapped_sql = ", ".join(
        f"{prefix}{sep}{opposite_side.get(suffix, suffix)} AS {prefix}{sep}{suffix}"
        for prefix, sep, suffix in name_parts
    )
    return pairs.selectExpr(
        f"inline(array(struct({', '.join(pairs.columns)}), struct({swapped_sql})))"
    )


@dataclass(frozen=True)
class Neighbourhood:
    """Inputs for generating friend suggestions.

    `members` has a row (user_id, channel_id, times_joined, lat, lon) for each channel of each geolocated
    user. `in_touch` is the output of `get_messaged_pairs`. `most_joins` is the maximum `times_joined`.
    """

    members: DataFrame
    in_touch: DataFrame
    radius_km: float = SUGGESTION_RADIUS_KM
    most_joins: int = 1

    @classmethod
    def of(
        cls,
        events: DataFrame,
        radius_km: float = SUGGESTION_RADIUS_KM,
        zones: ZoneMap | None = None,
    ) -> "Neighbourhood":
        """Build a neighbourhood from events. If `zones` is given, enrich `members` with their zone's columns."""
        user_positions = (
            positions(events)
            if zones is None
            else zones.match(positions(events)).drop("distance")
        )
        members = count_membership_joins(events).join(user_positions, "user_id")
        members, metrics = materialize_measured(
            members, "members", most_joins="coalesce(max(times_joined), 1)"
        )
        return cls(
            members, get_messaged_pairs(events), radius_km, metrics["most_joins"]
        )

    def stored(self) -> "Neighbourhood":
        """Return a copy with `in_touch` materialized, for callers that use it more than once."""
        return replace(self, in_touch=materialize(self.in_touch, "in-touch"))

    def fellow_members(self, query_points: DataFrame) -> DataFrame:
        """Join rows that have a channel and a position to that channel's members within `radius_km`.

        The join key combines channel and grid cell, so distant members of a channel are never compared.
        """
        return join_within_radius(
            query_points, self.members, self.radius_km, on=["channel_id"]
        )

    def suggested_pairs(
        self, details: Sequence[str] = (), **aggregates: str
    ) -> DataFrame:
        """Return pairs of nearby users who share a channel and have never messaged each other.

        One row per pair, with user_left < user_right, `distance_km`, the number of `shared_channels`,
        and `join_pairs`, which counts a channel once per pair of join events.
        `details` lists user-level columns of `members` to keep for both sides.
        `aggregates` defines extra SQL aggregates over the two users' `members` rows in the shared channels.
        """
        nearby_pairs = self.fellow_members(self.members).filter(
            "user_id_left < user_id_right"
        )
        detail_columns = [
            f"{name}_{side}" for name in details for side in ("left", "right")
        ]
        pairs = nearby_pairs.groupBy(
            *aliased_exprs(user_left="user_id_left", user_right="user_id_right"),
            *detail_columns,
        ).agg(
            *aliased_exprs(
                shared_channels="count(*)",
                join_pairs="sum(times_joined_left * times_joined_right)",
            ),
            *aliased_exprs(distance_km="min(distance_km)", **aggregates),
        )
        return pairs.join(self.in_touch, PAIR_KEYS, "left_anti")

    def pairs_sharing_several(self) -> DataFrame:
        """Near pairs with two or more `shared_channels`, with user_left < user_right and `distance_km`.

        Users meet on two channels at once, so a crowd that shares just one is never paired up. Only
        users with too many channels for that look into each of their channels.
        """
        channel_counts = self.members.groupBy("user_id").count()
        heavy_users = channel_counts.filter(
            f"count > {SMALL_SET.of(channel_counts.sparkSession)}"
        ).select("user_id")
        heavy_users, heavy_user_count = materialize_with_count(heavy_users, "hoarders")
        group_keys = aliased_exprs(user_left="user_id_left", user_right="user_id_right")

        regular_members = lookup_join(
            self.members, heavy_users, ["user_id"], "left_anti", heavy_user_count
        )
        channel_lists = regular_members.groupBy("user_id", "lat", "lon").agg(
            F.expr("collect_list(channel_id) AS channels")
        )
        channel_pairs = explode_item_pairs(
            materialize(channel_lists, "channel-lists"), "sort_array(channels)"
        ).drop("channels")
        nearby_pairs = join_within_radius(
            channel_pairs, channel_pairs, self.radius_km, on=["item", "other"]
        ).filter("user_id_left < user_id_right")
        # n shared channels produce n * (n - 1) / 2 joined rows; solve for n.
        shared_channels_sql = "bigint(round((1 + sqrt(1 + 8 * count(*))) / 2))"
        regular_pairs = nearby_pairs.groupBy(*group_keys).agg(
            *aliased_exprs(
                shared_channels=shared_channels_sql, distance_km="min(distance_km)"
            )
        )
        if not heavy_user_count:
            return regular_pairs
        nearby_pairs = self.fellow_members(
            lookup_join(
                self.members, heavy_users, ["user_id"], "left_semi", heavy_user_count
            )
        )
        pair_stats = nearby_pairs.groupBy(*group_keys).agg(
            *aliased_exprs(shared_channels="count(*)", distance_km="min(distance_km)")
        )
        heavy_pairs = symmetrize_pairs(pair_stats.filter("shared_channels > 1")).filter(
            "user_left < user_right"
        )
        return regular_pairs.union(heavy_pairs.dropDuplicates(PAIR_KEYS))


def build_correspondents(events: DataFrame) -> DataFrame:
    """Return both directions of every messaged pair, with the count `sent` left to right and the pair's last date."""
    pair_stats = (
        filter_addressed_messages(events)
        .groupBy(
            *aliased_exprs(
                low="least(message_from, message_to)",
                high="greatest(message_from, message_to)",
            )
        )
        .agg(
            *aliased_exprs(
                upward="count_if(message_from <= message_to)",
                total="count(*)",
                last_date="max(date)",
            )
        )
    )
    directions_sql = (
        "stack(2, low, high, upward, false, high, low, total - upward, true)"
    )
    directed_pairs = pair_stats.selectExpr(
        f"{directions_sql} AS (user_left, user_right, sent, is_mirror)", "last_date"
    )
    return directed_pairs.filter("NOT (is_mirror AND user_left = user_right)").drop(
        "is_mirror"
    )


def correspondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return existing contacts: both directions of every pair with a message between them, with counts."""
    return build_correspondents(Dataset(spark, data_dir).events())


def last_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and city of each sender's latest message, the location used for friend suggestions."""
    dataset = Dataset(spark, data_dir)
    messages_with_zone = dataset.zones().annotate(last_messages(dataset.events()))
    return messages_with_zone.select("user_id", "date", "lat", "lon", "zone_id", "city")


def subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one (user_id, subscription_channel) row per channel join event."""
    return get_channel_joins(Dataset(spark, data_dir).events()).selectExpr(
        "user_id", "channel_id AS subscription_channel"
    )
