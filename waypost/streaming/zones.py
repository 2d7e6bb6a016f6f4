"""Zone streaming jobs: exactly-once ingestion and live daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import is_valid_position
from waypost.functions.times import HOUR, parse_utc_timestamp, to_utc_date
from waypost.operators.zone_map import ZoneMap
from waypost.plans.marts.zones import COUNTED_TYPES
from waypost.sources.events import fingerprint
from waypost.sources.feed import replay_feed
from waypost.storage.folders import (
    DatePartitionedLog,
    distinct_dates,
    rebalance_for_write,
    overwrite,
    overwrite_partitions,
)
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import materialize, new_scratch_path
from waypost.streaming.job import StreamJob

# Allowed lateness: a delivery is on time if it arrives between its event time (device clock) and this long after.
ON_TIME_SECONDS = 48 * HOUR


class ZoneEventIngest(StreamJob):
    """Deduplicates events and writes them with their zone to `events`, partitioned by type.

    Events without a valid position are written to `unlocated` instead.

    A duplicate has the same date as its original, so `digests` stores a 16-byte hash per event,
    partitioned by date. Each micro-batch is deduplicated internally and then against only its own
    dates, however late it arrives. The streaming query is stateless.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.zones = zones
        self.digests = DatePartitionedLog(
            spark,
            f"{root}/digests",
            "date date, digest struct<high bigint, low bigint>",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.drop("feed_id", "arrived_at").withColumn(
            "digest", fingerprint()
        )
        return events_df.withColumnRenamed("actor", "user_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_digests_df = self.digests.read(distinct_dates(batch_df)).filter(
            f"batch < {batch_id}"
        )
        new_events_df = materialize(
            batch_df.dropDuplicates(["digest"]).join(
                seen_digests_df, "digest", "left_anti"
            ),
            "new-events",
        )
        self.digests.put(new_events_df.select("date", "digest"), batch_id)
        batch_df = new_events_df.drop("digest")
        zoned_df = self.zones.match(batch_df).withColumn("batch", F.lit(batch_id))
        overwrite_partitions(zoned_df, f"{self.root}/events", ["event_type", "batch"])
        overwrite(
            rebalance_for_write(batch_df.filter(~is_valid_position())),
            f"{self.root}/unlocated/batch={batch_id}",
        )

    def read(self) -> DataFrame:
        event_fields = "event_type string, date date, message_id bigint, user_id bigint, datetime string"
        return self._read_folder(
            "events", f"{event_fields}, lat double, lon double, zone_id string"
        )


class ZoneCounts(StreamJob):
    """Maintains daily counts per zone in `counts`, and routes deliveries that are not on time to `late`.

    Lateness depends only on each delivery's own event and arrival times, so one incorrect device clock
    cannot cause other deliveries to be treated as late.
    """

    def __init__(self, spark: SparkSession, root: str, zones: ZoneMap):
        super().__init__(spark, root)
        self.zones = zones
        schema = "day date, zone_id string, " + ", ".join(
            f"{event_type}s bigint" for event_type in COUNTED_TYPES
        )
        self.counts = KeyedTable(spark, f"{root}/counts", schema, ["day", "zone_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(
            is_valid_position() & F.col("event_type").isin(*COUNTED_TYPES)
        )
        on_time_expr = f"arrived_at BETWEEN timestamp_seconds(moment) AND timestamp_seconds(moment + {ON_TIME_SECONDS})"
        return events_df.withColumn("moment", parse_utc_timestamp()).selectExpr(
            "*", f"coalesce({on_time_expr}, false) AS on_time"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite(
            batch_df.filter("NOT on_time").drop("moment", "on_time"),
            f"{self.root}/late/batch={batch_id}",
        )
        indicator_cols = [
            F.expr(f"bigint(event_type = '{event_type}')")
            for event_type in COUNTED_TYPES
        ]
        increments_df = self.zones.match(batch_df.filter("on_time")).select(
            to_utc_date(), "zone_id", *indicator_cols
        )
        sum_exprs = aliased_exprs(
            **{f"{event_type}s": f"sum({event_type}s)" for event_type in COUNTED_TYPES}
        )
        self.counts.replace(
            batch_id,
            self.counts.read()
            .union(increments_df)
            .groupBy("day", "zone_id")
            .agg(*sum_exprs),
        )

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_zone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into the data lake, deduplicating events and enriching each with its zone."""
    dataset = Dataset(spark, data_dir)
    job = ZoneEventIngest(
        spark, new_scratch_path(spark, "zone-events"), dataset.zones()
    )
    return job.drain(replay_feed(dataset.nested_feed()))


def stream_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per zone and day for live dashboards, leaving late events to the batch jobs."""
    dataset = Dataset(spark, data_dir)
    return ZoneCounts(
        spark, new_scratch_path(spark, "zone-counts"), dataset.zones()
    ).drain(replay_feed(dataset.nested_feed()))
