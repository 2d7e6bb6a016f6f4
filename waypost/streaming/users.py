"""Streaming jobs that maintain per-user tables: last location, travel log and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs, evaluate_once
from waypost.functions.geo import is_valid_position
from waypost.functions.times import MINUTE
from waypost.operators.extremes import max_per_key
from waypost.operators.joins import broadcast_if_small
from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import (
    filter_dated_events,
    filter_sent_messages,
    filter_timed_events,
    with_actor,
)
from waypost.plans.social import RECENCY_COLUMNS
from waypost.sources.feed import replay_feed
from waypost.storage.folders import DatePartitionedLog, distinct_dates
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import materialize_with_count, new_scratch_path
from waypost.streaming.job import StreamJob

# An inactivity gap longer than this ends a session.
SESSION_GAP_SECONDS = 30 * MINUTE


class LastLocations(StreamJob):
    """Upserts each sender's latest geolocated message and its city into `last_locations`.

    The state is one running maximum per sender, so a late-arriving older message has no effect.
    """

    output_mode = "update"
    has_state = True

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.zones = zones
        schema = "user_id bigint, date date, message_id bigint, lat double, lon double, zone_id string, act_city string"
        self.table = KeyedTable(spark, f"{root}/last_locations", schema, ["user_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return max_per_key(
            filter_sent_messages(stream_df).filter(is_valid_position()),
            ["user_id"],
            RECENCY_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            batch_id, self.zones.match(batch_df).withColumnRenamed("city", "act_city")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class TravelLogs(StreamJob):
    """Maintains in `travel_logs` the city changes of each sender who has moved at least once.

    A late message can fall anywhere in a sender's history, so each message's city is stored in `visits`,
    partitioned by date. A micro-batch recomputes only the affected days in `day_routes`, then concatenates
    its senders' daily routes. Tables are used instead of streaming state, where a highly active sender's
    history would be a single value in one task.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.zones = zones
        key_fields = "user_id bigint, date date"
        self.visits = DatePartitionedLog(
            spark, f"{root}/visits", f"{key_fields}, message_id bigint, city string"
        )
        self.routes = KeyedTable(
            spark,
            f"{root}/day_routes",
            f"{key_fields}, route array<string>",
            ["user_id", "date"],
        )
        schema = "user_id bigint, travel_count bigint, travel_array array<string>, last_move_on date"
        self.table = KeyedTable(spark, f"{root}/travel_logs", schema, ["user_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_dated_events(filter_sent_messages(stream_df)).select(
            "user_id", "date", "message_id", "lat", "lon"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        visits_df = self.zones.match(batch_df).select(
            "user_id", "date", "message_id", "city"
        )
        self.visits.put(visits_df, batch_id)
        affected_keys_df, key_count = materialize_with_count(
            visits_df.select(*self.routes.keys).distinct(), "touched-days"
        )
        affected_visits_df = self.visits.read(distinct_dates(affected_keys_df)).join(
            broadcast_if_small(affected_keys_df, key_count), self.routes.keys
        )
        self.routes.upsert(batch_id, self._day_routes(affected_visits_df.drop("batch")))
        senders_df = broadcast_if_small(
            affected_keys_df.select("user_id").distinct(), key_count
        )
        self.table.upsert(batch_id, self._logs(self.routes.read(among=senders_df)))

    @staticmethod
    def _day_routes(visits_df: DataFrame) -> DataFrame:
        sequences = Sequences.fit(visits_df, "user_id", ["date", "message_id"]).then_by(
            "city"
        )
        is_entry_expr = f"NOT struct(date, city) <=> lag(struct(date, city)) OVER ({sequences.window}) AS is_entry"
        grouped_entries = (
            sequences.spread_counted(visits_df)
            .selectExpr("*", is_entry_expr)
            .filter("is_entry")
            .groupBy("user_id", "date")
        )
        return grouped_entries.agg(
            *aliased_exprs(
                route="sort_array(collect_list(struct(message_id, city))).city"
            )
        )

    @staticmethod
    def _logs(routes_df: DataFrame) -> DataFrame:
        sorted_routes_expr = "sort_array(collect_list(struct(date, route)))"
        stop_expr = "named_struct('date', day.date, 'city', city)"
        stops_expr = f"flatten(transform({sorted_routes_expr}, day -> transform(day.route, city -> {stop_expr})))"
        stops_df = (
            routes_df.groupBy("user_id")
            .agg(*aliased_exprs(stops=stops_expr))
            .withColumn("stops", evaluate_once(F.col("stops")))
        )
        moves_col = evaluate_once(
            F.expr(
                "filter(stops, (stop, index) -> stop.city != get(stops, index - 1).city)"
            )
        )
        moves_df = stops_df.select("user_id", moves_col.alias("moves")).filter(
            "size(moves) > 0"
        )
        return moves_df.select(
            "user_id",
            *aliased_exprs(
                travel_count="bigint(size(moves))",
                travel_array="moves.city",
                last_move_on="array_max(moves.date)",
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class UserSessions(StreamJob):
    """Maintains sessions per user and zone, including open sessions, in `sessions`.

    Spark's built-in session windows either drop late rows or rewrite every session in every micro-batch.
    Instead, each batch's events are merged as intervals with the stored sessions for the same user and
    zone. Events are first pre-aggregated into buckets of one session gap, so the row count for even the
    most active user is bounded by the time range rather than by event volume.
    """

    _OWNER = ("user_id", "zone_id")

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.zones = zones
        schema = "user_id bigint, zone_id string, started_at timestamp, ended_at timestamp, event_count bigint"
        self.table = KeyedTable(
            spark, f"{root}/sessions", schema, [*self._OWNER, "started_at"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_timed_events(with_actor(stream_df)).select(
            "user_id", "moment", "lat", "lon"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bound_exprs = aliased_exprs(
            started_at="timestamp_seconds(min(moment))",
            ended_at="timestamp_seconds(max(moment))",
        )
        intervals_df, interval_count = materialize_with_count(
            self.zones.match(batch_df)
            .groupBy(
                *self._OWNER, F.expr(f"floor(moment / {SESSION_GAP_SECONDS}) AS slot")
            )
            .agg(
                *bound_exprs, *aliased_exprs(event_count="count(*)", is_stored="false")
            )
            .drop("slot"),
            "bursts",
        )
        existing_df = self.table.read(
            among=broadcast_if_small(intervals_df.select(*self._OWNER), interval_count)
        )
        self.table.upsert(
            batch_id,
            self._merge(
                intervals_df.unionByName(
                    existing_df.withColumn("is_stored", F.lit(True))
                )
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return upserts for new or updated sessions, and tombstones for the stored sessions merged into them."""
        partition_keys = ", ".join(self._OWNER)
        window_prefix = f"PARTITION BY {partition_keys} ORDER BY started_at, is_stored ROWS BETWEEN UNBOUNDED PRECEDING"
        gap_expr = f"unix_seconds(started_at) - unix_seconds(max(ended_at) OVER ({window_prefix} AND 1 PRECEDING))"
        over_session = f"OVER (PARTITION BY {partition_keys}, session_no)"
        return (
            intervals_df.selectExpr(
                "*", f"coalesce({gap_expr} > {SESSION_GAP_SECONDS}, true) AS opens"
            )
            .selectExpr(
                "*",
                f"count_if(opens) OVER ({window_prefix} AND CURRENT ROW) AS session_no",
            )
            .selectExpr(
                *self._OWNER,
                "started_at",
                f"max(ended_at) {over_session} AS ended_at",
                f"sum(event_count) {over_session} AS event_count",
                f"is_stored AND started_at > min(started_at) {over_session} AS is_deleted",
                f"opens AND NOT bool_and(is_stored) {over_session} AS has_grown",
            )
            .filter("has_grown OR is_deleted")
        )


def stream_last_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each sender's latest message location, for features that cannot wait for the batch refresh."""
    dataset = Dataset(spark, data_dir)
    return LastLocations(
        spark, new_scratch_path(spark, "locations"), dataset.zones()
    ).drain(replay_feed(dataset.nested_feed()))


def stream_travel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a travel log per sender, placing late-arriving messages in the correct order."""
    dataset = Dataset(spark, data_dir)
    return TravelLogs(
        spark, new_scratch_path(spark, "travel-logs"), dataset.zones()
    ).drain(replay_feed(dataset.nested_feed()))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per user and zone with a 30-minute inactivity gap, to measure time spent."""
    dataset = Dataset(spark, data_dir)
    return UserSessions(
        spark, new_scratch_path(spark, "sessions"), dataset.zones()
    ).drain(replay_feed(dataset.nested_feed()))
