"""Enforce the retention policy: delete dormant users' events and mask their ids in other users' events."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.joins import lookup_join
from waypost.sources.events import (
    EVENT_SCHEMA,
    flatten,
    read_events,
    read_nested_events,
    require_event_schema,
)
from waypost.storage.folders import rebalance_for_write
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)

# `purge_dormant_users` retains users who were active in the last 90 days of stored data.
RETENTION_CUTOFF = dt.date(2024, 1, 22)

# The user id expression for each role in which an event can reference a user.
_ROLE_EXPRESSIONS = {
    "actor": "coalesce(event.message_from, event.user)",
    "recipient": "event.message_to",
    "subject": "event.user",
}
_STORED_EVENT_TYPE_SQL = "nullif(event_type, '') AS event_type"


def find_dormant_users(
    events: DataFrame, deliveries: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Return the `user_id` of actors whose last dated event is before `cutoff` and who have no events in `deliveries`.

    An actor whose events all have null dates is not considered dormant.
    """
    activity = events.select("actor", "date").union(
        deliveries.select("actor", F.lit(cutoff))
    )
    last_seen = (
        activity.filter("actor IS NOT NULL")
        .groupBy("actor")
        .agg(*aliased_exprs(last_date="max(date)"))
    )
    return last_seen.filter(F.col("last_date") < cutoff).selectExpr("actor AS user_id")


def purge_store(
    spark: SparkSession,
    store_path: str,
    deliveries_path: str,
    target_path: str,
    cutoff: dt.date,
) -> DataFrame:
    """Write a copy of the store without dormant users to a new directory, partitioned by event_type.

    Their own events are deleted, dated or not. In other events, a `message_to` or `user` referencing them is
    set to null. Returns row counts per event type and date: before the purge, deleted, masked and after.

    The source store is never modified, so an interrupted run loses no data. Erasure is complete only once
    the store's owner has switched readers to the new directory and deleted the old one.
    """
    require_event_schema(spark, store_path)
    require_event_schema(spark, deliveries_path)
    stored = read_nested_events(spark, store_path).withColumn(
        "parties", F.struct(*aliased_exprs(**_ROLE_EXPRESSIONS))
    )
    dormant_users = find_dormant_users(
        flatten(stored), read_events(spark, deliveries_path), cutoff
    )
    erasure_flags, flag_row_count = materialize_with_count(
        _build_erasure_flags(stored, dormant_users), "erasures"
    )

    retained = lookup_join(
        stored, erasure_flags, ["parties"], "left", flag_row_count
    ).filter("erase_actor IS NULL")
    masked_event = F.col("event").withField(
        "message_to", F.expr("if(erase_recipient, NULL, event.message_to)")
    )
    masked_event = masked_event.withField(
        "user", F.expr("if(erase_subject, NULL, event.user)")
    )
    purged = retained.withColumn("event", masked_event).select(*EVENT_SCHEMA.names)
    rebalance_for_write(purged, ["event_type"], ["date"]).write.parquet(
        target_path, partitionBy="event_type"
    )

    before = lookup_join(
        stored.selectExpr(_STORED_EVENT_TYPE_SQL, "date", "parties"),
        erasure_flags,
        ["parties"],
        "left",
        flag_row_count,
    )
    return materialize(
        _build_purge_report(before, read_nested_events(spark, target_path)),
        "purge-counts",
    )


def _build_erasure_flags(stored: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct `parties` that reference any of `users`, with an `erase_<role>` flag (true or null) per role.

    The three role lookups run on this narrow projection, so that message text passes through only one join.
    """
    users, user_count = materialize_with_count(users, "dormant-users")
    parties = stored.select("parties").distinct().select("parties", "parties.*")
    for role in _ROLE_EXPRESSIONS:
        role_flags = users.selectExpr(f"user_id AS {role}", f"true AS erase_{role}")
        parties = lookup_join(
            materialize(parties, "parties"), role_flags, [role], "left", user_count
        ).drop(role)
    return parties.filter(" OR ".join(f"erase_{role}" for role in _ROLE_EXPRESSIONS))


def _build_purge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    outcome_sql = "CASE WHEN erase_actor THEN 'deleted' WHEN erase_recipient OR erase_subject THEN 'masked' ELSE 'same' END"
    outcomes = before.selectExpr("event_type", "date", f"{outcome_sql} AS fate")
    outcomes = outcomes.union(after.selectExpr("event_type", "date", "'after'"))
    count_exprs = {
        f"rows_{name}": f"count_if(fate = '{name}')"
        for name in ("deleted", "masked", "after")
    }
    return outcomes.groupBy("event_type", "date").agg(
        *aliased_exprs(rows_before="count_if(fate != 'after')", **count_exprs)
    )


def purge_dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the store without dormant users and return the deleted and masked row counts."""
    dataset = Dataset(spark, data_dir)
    target_path = new_scratch_path(spark, "purged-store")
    return purge_store(
        spark,
        dataset.events_path,
        dataset.path("geo_event_feed"),
        target_path,
        RETENTION_CUTOFF,
    )
