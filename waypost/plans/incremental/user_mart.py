"""Incrementally update the user mart by upserting the rows of the users affected by each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.changes import label_changes
from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap
from waypost.plans.incremental.ledger import MessageLedger, SenderDailySummary
from waypost.plans.marts import users
from waypost.settings import KEY_ROWS
from waypost.sources.feed import split_by_arrival
from waypost.storage import files
from waypost.storage.folders import overwrite, overwrite_partitions, read_existing
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import (
    materialize,
    materialize_measured,
    new_scratch_path,
    scratch_scope,
)

NUM_BUCKETS = 32

# Expected upper bound on a sender's history, about 27 years. Affects only how work is partitioned, never the results.
_HISTORY_DAYS = 10_000

_DAY_SCHEMA = "messages array<struct<datetime string, message_id bigint, city string>>, n_messages int"
_MART_SCHEMA = (
    "user_id bigint, act_city string, home_city string, travel_count bigint, travel_array array<string>,"
    " time timestamp, timezone string"
)


class IncrementalUserMart:
    """An incrementally updated user mart under `root`, equivalent to a full rebuild over all applied events.

    Each batch is merged into the ledger, the affected daily summaries are recomputed, and their senders'
    profiles are rebuilt from the summaries. The `mart_users` directory is plain Parquet, hash-partitioned
    by user into `num_buckets` buckets, and only changed buckets are rewritten. `num_buckets` must not change
    for the lifetime of the mart. If a run is interrupted, the next call completes the pending steps first.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: ZoneMap,
        num_buckets: int = NUM_BUCKETS,
    ):
        self.spark = spark
        self.zones = zones
        self.path = f"{root}/{users.FOLDER}"
        self.ledger = MessageLedger(
            spark, f"{root}/message_ledger", users.PRECEDENCE_COLUMNS
        )
        self.days = SenderDailySummary(
            spark,
            f"{root}/user_days",
            self.ledger,
            "user_id",
            _DAY_SCHEMA,
            _select_profile_messages,
        )
        self.mart = KeyedTable(
            spark, f"{root}/user_profiles", _MART_SCHEMA, ["user_id"]
        )
        self._bucket = F.expr(f"int(pmod(xxhash64(user_id), {num_buckets}))")

    def start(self, events: DataFrame) -> None:
        """Run the initial load of the mart, unless it is already initialized."""
        self.ledger.start(users.deduplicate_messages(events, self.zones))
        self._catch_up()

    def apply(self, events: DataFrame) -> None:
        """Merge new or late-arriving events. Replayed events have no effect."""
        self._catch_up()
        self.ledger.absorb(users.deduplicate_messages(events, self.zones))
        self._catch_up()

    def read(self) -> DataFrame:
        """Read the published mart."""
        return read_existing(self.spark, _MART_SCHEMA, [self.path])

    @scratch_scope()
    def _catch_up(self) -> None:
        version = self.ledger.version()
        if version == 0 and not self.mart.has(version):
            self.mart.replace(
                version, _build_profiles(self.days.start()), by_range=False
            )
        elif not self.mart.has(version):
            affected_users = self.days.follow(version)
            profiles = _build_profiles(
                self.days.table.read(among=affected_users)
            ).withColumn("is_deleted", F.lit(False))
            self.mart.upsert(
                version,
                affected_users.join(profiles, "user_id", "left").fillna(
                    True, "is_deleted"
                ),
            )
        marker_path = f"{self.mart.newest_path()}/_PUBLISHED"
        if not files.exists(self.spark, marker_path):
            self._publish(version)
            files.touch(self.spark, marker_path)

    def _publish(self, version: int) -> None:
        """Overwrite the buckets of the users affected by a ledger version. Version 0 writes all buckets."""
        if version == 0:
            overwrite_partitions(
                self.mart.read().withColumn("bucket", self._bucket),
                self.path,
                ["bucket"],
            )
            return
        affected_users = self.ledger.changes(version).selectExpr(
            "explode(array(user_id, displaced.user_id)) AS user_id"
        )
        changed_buckets = (
            affected_users.dropna().agg(F.collect_set(self._bucket)).first()[0]
        )
        profiles = self.mart.read(where=self._bucket.isin(changed_buckets)).withColumn(
            "bucket", self._bucket
        )
        profiles, metrics = materialize_measured(
            profiles, "changed-buckets", filled="collect_set(bucket)"
        )
        overwrite_partitions(profiles, self.path, ["bucket"])
        for bucket in set(changed_buckets) - set(metrics["filled"]):
            overwrite(
                profiles.drop("bucket").filter("false"), f"{self.path}/bucket={bucket}"
            )


def _select_profile_messages(kept: DataFrame) -> DataFrame:
    """Select the messages a profile needs per sender and date: the first of each same-city run, and the latest."""
    kept = kept.select("user_id", "date", "message_id", "city", "datetime")
    sequences = users.build_message_order(kept)
    if not sequences.hot_keys:
        return _summarize_days(kept, sequences)
    # Recombining a day split across slices needs a second shuffle. Handle hot keys separately so other senders avoid it.
    is_hot_key = F.col("user_id").isin(*sequences.hot_keys)
    non_skewed_summaries = _summarize_days(
        kept.filter(~is_hot_key), Sequences(sequences.key, sequences.order)
    )
    return non_skewed_summaries.union(
        _summarize_days(kept.filter(is_hot_key), sequences)
    )


def _summarize_days(kept: DataFrame, sequences: Sequences) -> DataFrame:
    same_run_sql = " AND ".join(
        f"{column} <=> lag({column}) OVER ({sequences.window})"
        for column in ("date", "city")
    )
    flagged = sequences.spread(kept).selectExpr(
        "*", f"{same_run_sql} AND row_number() OVER ({sequences.window}) > 1 AS stays"
    )
    message_struct = "struct(datetime, message_id, city)"
    run_starts_sql = f"collect_list({message_struct}) FILTER (WHERE NOT stays)"
    latest_sql = f"max({message_struct}) FILTER (WHERE stays)"
    messages_sql = f"array_compact(array_append({run_starts_sql}, {latest_sql}))"
    agg_exprs = aliased_exprs(
        first_id="min(message_id)", last_id="max(message_id)", messages=messages_sql
    )
    return (
        flagged.groupBy("user_id", "date")
        .agg(*agg_exprs)
        .withColumn("n_messages", F.size("messages"))
    )


def _find_high_volume_days(daily_summaries: DataFrame) -> DataFrame:
    """Return the days that could make a sender too large for one task. A full history of smaller days still fits.

    Such days are rare, so Parquet statistics on `n_messages` let the scan skip most summaries. A summary
    written without that column is treated as high-volume.
    """
    return daily_summaries.filter(
        f"n_messages IS NULL OR n_messages > {KEY_ROWS.of(daily_summaries.sparkSession) // _HISTORY_DAYS}"
    )


def _build_profiles(daily_summaries: DataFrame) -> DataFrame:
    high_volume_messages = _find_high_volume_days(daily_summaries).selectExpr(
        "user_id", "date", "explode(messages.message_id) AS message_id"
    )
    return users.user_profiles(
        daily_summaries.selectExpr("user_id", "date", "inline(messages)"),
        users.build_message_order(high_volume_messages),
    )


def user_mart_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed in two batches and return the user mart with each row's change type."""
    dataset = Dataset(spark, data_dir)
    user_mart = IncrementalUserMart(
        spark, new_scratch_path(spark, "stored-user-mart"), dataset.zones()
    )
    user_mart.start(dataset.events())
    initial_snapshot = materialize(user_mart.mart.read(), "starting-mart")
    for batch in split_by_arrival(dataset.feed(), 2):
        user_mart.apply(batch)
    return label_changes(
        user_mart.read(), initial_snapshot, "user_id", user_mart.mart.columns
    )
