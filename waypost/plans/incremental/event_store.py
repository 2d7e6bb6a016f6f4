"""Deduplicate incoming events and merge them into the event store."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.joins import broadcast_if_small, anti_join
from waypost.sources.events import EVENT_SCHEMA, fingerprint, read_nested_events
from waypost.sources.feed import split_by_arrival
from waypost.storage.folders import distinct_dates, rebalance_for_write
from waypost.storage.scratch import (
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)

_STORED_EVENT_TYPE_SQL = "nullif(event_type, '') AS event_type"
_MAX_RANGES = 100


@scratch_scope()
def merge_deliveries(store_path: str, deliveries: DataFrame) -> None:
    """Deduplicate `deliveries` and append the new events to the store, a directory partitioned by event_type.

    New events are identified from the store's contents alone, so the merge is idempotent: replaying a
    batch adds nothing, and retrying a partially written batch adds only the missing events.
    """
    events = deliveries.selectExpr(
        "event", _STORED_EVENT_TYPE_SQL, "date", "lat", "lon"
    )
    events, event_count = materialize_with_count(
        events.select(
            "*", fingerprint("event.").alias("digest"), _hash_narrow_columns()
        ),
        "batch",
    )
    narrow_hashes = broadcast_if_small(events.select("outline").distinct(), event_count)

    # Parquet statistics prune dates outside the batch. Message text is read only for dates where the
    # narrow-column hash finds candidate duplicates, and is hashed only for those candidates.
    stored = read_nested_events(deliveries.sparkSession, store_path).select(
        "*", _hash_narrow_columns()
    )
    candidates = stored.join(narrow_hashes, "outline", "left_semi")
    candidate_dates = distinct_dates(
        candidates.filter(_build_date_filter(distinct_dates(events)))
    )
    existing_digests = (
        candidates.filter(_build_date_filter(candidate_dates))
        .select(fingerprint("event.").alias("digest"))
        .distinct()
    )

    new_events = anti_join(
        events.dropDuplicates(["digest"]), existing_digests, ["digest"]
    ).select(*EVENT_SCHEMA.names)
    rebalance_for_write(new_events, ["event_type"], ["date"]).write.parquet(
        store_path, "append", "event_type"
    )


def _hash_narrow_columns() -> Column:
    """Hash an event's narrow columns as a cheap prefilter. Duplicate events always have the same hash."""
    id_columns = (
        "event.message_id, event.message_from, event.user, event.subscription_channel"
    )
    return F.expr(f"xxhash64(event_type, date, {id_columns}) AS outline")


def _build_date_filter(dates: Sequence[dt.date | None]) -> Column:
    """Build a filter for `date` in `dates`, with a range per month because Spark pushes down a long IN list as one range."""
    dates_by_month = [
        list(days)
        for _, days in groupby(
            sorted(filter(None, dates)), key=lambda date: date.replace(day=1)
        )
    ]
    ranges = [
        f"date >= DATE'{days[0]}' AND date <= DATE'{days[-1]}'"
        for days in dates_by_month
    ]
    in_list = F.col("date").isin([day for days in dates_by_month for day in days])
    in_ranges = (
        F.expr(" OR ".join(["false", *ranges]))
        if len(ranges) <= _MAX_RANGES
        else F.lit(True)
    )
    return (in_ranges & in_list) | (F.isnull("date") & F.lit(None in dates))


def reconcile(before: DataFrame, deliveries: DataFrame, after: DataFrame) -> DataFrame:
    """Return row counts per event type and date: before the merge, added, skipped as duplicates, and after."""
    stages = {"before": before, "delivered": deliveries, "after": after}
    labelled_dfs = [
        df.selectExpr(_STORED_EVENT_TYPE_SQL, "date", f"'{stage}' AS stage")
        for stage, df in stages.items()
    ]
    grouped = reduce(DataFrame.union, labelled_dfs).groupBy("event_type", "date")
    return grouped.agg(
        *aliased_exprs(**{stage: f"count_if(stage = '{stage}')" for stage in stages})
    ).selectExpr(
        "event_type",
        "date",
        "before AS rows_before",
        "after - before AS rows_added",
        "delivered - (after - before) AS rows_skipped",
        "after AS rows_after",
    )


def merge_feed_into_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the store in two batches, and reconcile row counts to check for data loss."""
    dataset = Dataset(spark, data_dir)
    store_path = new_scratch_path(spark, "event-store")
    stored = read_nested_events(spark, dataset.events_path)
    feed = dataset.nested_feed()
    rebalance_for_write(stored, ["event_type"], ["date"]).write.parquet(
        store_path, partitionBy="event_type"
    )
    for batch in split_by_arrival(feed, 2):
        merge_deliveries(store_path, batch)
    return reconcile(stored, feed, read_nested_events(spark, store_path))
