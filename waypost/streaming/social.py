"""Social streaming jobs: joining reactions to messages, and suggesting friends to new channel members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import haversine_km
from waypost.functions.times import DAY
from waypost.operators.joins import balanced_join, broadcast_if_small, lookup_join
from waypost.operators.proximity import (
    with_grid_cell,
    join_within_radius,
    explode_probe_cells,
)
from waypost.operators.zone_map import nullify_invalid_coordinates
from waypost.plans.selections import filter_timed_events
from waypost.plans.social import (
    PAIR_KEYS,
    SUGGESTION_RADIUS_KM,
    symmetrize_pairs,
    get_channel_joins,
    memberships,
    get_messaged_pairs,
    positions,
)
from waypost.sources.feed import replay_feed
from waypost.storage.folders import overwrite, overwrite_partitions, read_existing
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from waypost.streaming.job import StreamJob

# Maximum delay after a message for a reaction to be attributed to it.
REACTION_WINDOW_SECONDS = DAY

# Event time (device clock) is bucketed into slots of one reaction window; a `period` partition holds this many.
_SLOTS_PER_PERIOD = 14


class ReactionReach(StreamJob):
    """Appends every matching pair of message and reaction deliveries to `reach`, regardless of arrival order.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state, and
    would skew all reactions to a popular message into one task. Instead, deliveries are stored in `seen`,
    partitioned by event-time period, and each micro-batch is joined only to the partitions it can match.
    """

    _SEEN = (
        "message_id bigint, is_post boolean, slot bigint, batch bigint,"
        " delivery struct<feed_id bigint, author bigint, moment bigint, lat double, lon double>"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = nullify_invalid_coordinates(
            filter_timed_events(
                stream_df.filter(
                    "message_id IS NOT NULL AND event_type IN ('message', 'reaction')"
                )
            )
        )
        author_expr = "if(event_type = 'message', message_from, `user`) AS author"
        return events_df.selectExpr(
            "message_id",
            "event_type = 'message' AS is_post",
            f"floor(moment / {REACTION_WINDOW_SECONDS}) AS slot",
            f"struct(feed_id, {author_expr}, moment, lat, lon) AS delivery",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        reach_df = self._new_pairs(batch_df, batch_id).select(
            *aliased_exprs(
                message_feed_id="post.feed_id",
                reaction_feed_id="reaction.feed_id",
                message_id="message_id",
                sender="post.author",
                reactor="reaction.author",
                delay_seconds="reaction.moment - post.moment",
            ),
            haversine_km("post.lat", "post.lon", "reaction.lat", "reaction.lon").alias(
                "distance_km"
            ),
        )
        in_window_df = reach_df.filter(
            f"delay_seconds BETWEEN 0 AND {REACTION_WINDOW_SECONDS}"
        )
        overwrite(in_window_df, f"{self.root}/reach/batch={batch_id}")

    def _new_pairs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch to `seen` and return its new message-reaction pairs from the same or adjacent slots."""
        period_expr = f"floor(slot / {_SLOTS_PER_PERIOD}) AS period"
        seen_path = f"{self.root}/seen"
        overwrite_partitions(
            batch_df.selectExpr("*", period_expr, f"{batch_id} AS batch"),
            seen_path,
            ["period", "batch"],
        )
        probes_df = batch_df.selectExpr(
            "message_id",
            "NOT is_post AS is_post",
            "explode(array(slot, slot + if(is_post, 1, -1))) AS slot",
            "delivery AS new",
        )
        periods = (
            probes_df.selectExpr(period_expr).agg(F.collect_set("period")).first()[0]
        )
        seen_df = read_existing(
            self.spark,
            self._SEEN,
            [f"{seen_path}/period={period}" for period in periods],
            basePath=seen_path,
        )
        pairs_df = balanced_join(probes_df, seen_df, ["message_id", "is_post", "slot"])
        # Pairs within this batch match from both sides; deduplicate by keeping the match probed from the reaction.
        return pairs_df.filter(f"is_post OR batch < {batch_id}").selectExpr(
            "message_id",
            "if(is_post, delivery, new) AS post",
            "if(is_post, new, delivery) AS reaction",
        )

    def read(self) -> DataFrame:
        id_fields = "message_feed_id bigint, reaction_feed_id bigint, message_id bigint, sender bigint, reactor bigint"
        return self._read_folder(
            "reach", f"{id_fields}, delay_seconds bigint, distance_km double"
        )


class JoinSuggestions(StreamJob):
    """Appends to `suggestions`, when a user first joins a channel, its nearby members with no prior contact.

    Members, positions and message history are bootstrapped once from the historical events in
    `history_df` into tables under the root. Each micro-batch reads them only for its own users and
    channels, and `joined` tracks every membership seen, so the streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, root: str, history_df: DataFrame):
        super().__init__(spark, root)
        user_field = "user_id bigint"
        channel_field = "channel_id bigint"
        position_fields = "lat double, lon double"
        self.positions = KeyedTable(
            spark, f"{root}/positions", f"{user_field}, {position_fields}", ["user_id"]
        )
        self.joined = KeyedTable(
            spark,
            f"{root}/joined",
            f"{user_field}, {channel_field}",
            ["user_id", "channel_id"],
        )
        self.acquainted = KeyedTable(
            spark,
            f"{root}/acquainted",
            "user_left bigint, user_right bigint",
            PAIR_KEYS,
        )
        member_schema = f"{channel_field}, cell bigint, {user_field}, {position_fields}"
        self.members = KeyedTable(
            spark, f"{root}/members", member_schema, ["channel_id", "cell", "user_id"]
        )

        self.positions.replace(0, positions(history_df))
        self.joined.replace(0, memberships(history_df))
        self.acquainted.replace(0, symmetrize_pairs(get_messaged_pairs(history_df)))
        members_df = self.joined.read().join(self.positions.read(), "user_id")
        self.members.replace(0, with_grid_cell(members_df, SUGGESTION_RADIUS_KM))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_channel_joins(stream_df).select("user_id", "channel_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.joined.has(batch_id + 1):
            return
        memberships_df, row_count = materialize_with_count(batch_df.distinct(), "joins")
        existing_df = self.joined.read(
            among=broadcast_if_small(memberships_df, row_count)
        )
        new_memberships_df = materialize(
            memberships_df.join(existing_df, self.joined.keys, "left_anti"),
            "first-joins",
        )
        self._suggest(
            new_memberships_df,
            broadcast_if_small(new_memberships_df.select("user_id"), row_count),
            batch_id,
        )
        self.joined.upsert(
            batch_id + 1, new_memberships_df.withColumn("is_new", F.lit(True))
        )

    def _suggest(
        self, new_memberships_df: DataFrame, user_ids_df: DataFrame, batch_id: int
    ) -> None:
        new_members_df = materialize(
            lookup_join(
                new_memberships_df, self.positions.read(among=user_ids_df), ["user_id"]
            ),
            "newcomers",
        )
        cells_df = (
            explode_probe_cells(new_members_df, SUGGESTION_RADIUS_KM)
            .select("channel_id", "cell")
            .distinct()
        )
        members_df = self.members.read(
            among=broadcast_if_small(*materialize_with_count(cells_df, "cells"))
        ).drop("cell")
        nearby_df = join_within_radius(
            new_members_df,
            materialize(members_df, "members"),
            SUGGESTION_RADIUS_KM,
            on=["channel_id"],
        )
        contacts_df = self.acquainted.read(among=user_ids_df.toDF("user_left"))
        candidates_df = nearby_df.selectExpr(
            "user_id_left AS user_left",
            "channel_id",
            "user_id_right AS user_right",
            "distance_km",
        )
        overwrite(
            candidates_df.join(contacts_df, PAIR_KEYS, "left_anti"),
            f"{self.root}/suggestions/batch={batch_id}",
        )

    def read(self) -> DataFrame:
        schema = (
            "user_left bigint, channel_id bigint, user_right bigint, distance_km double"
        )
        return self._read_folder("suggestions", schema)


def stream_reaction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay and distance between each message and its reactions as deliveries arrive."""
    feed_df = Dataset(spark, data_dir).nested_feed()
    return ReactionReach(spark, new_scratch_path(spark, "reaction-reach")).drain(
        replay_feed(feed_df)
    )


def stream_friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest to each new channel member the nearby members they have not exchanged messages with."""
    dataset = Dataset(spark, data_dir)
    job = JoinSuggestions(
        spark, new_scratch_path(spark, "suggestions"), dataset.events()
    )
    return job.drain(replay_feed(dataset.nested_feed()))
