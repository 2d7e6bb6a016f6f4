"""Audience metrics per zone: active users, weekly cohorts, residents and visitors.

Events are first reduced to one row per user, zone and day or week. The row count of even the most
active account is then bounded by the number of dates and cities, so per-user window partitions stay small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.times import month_start, week_start
from waypost.operators.extremes import min_per_key
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import (
    filter_dated_events,
    filter_sent_messages,
    with_actor,
)


def get_daily_active_users(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return the distinct (zone_id, date, user_id) rows of events with a location, a date and an actor."""
    return (
        zones.match(filter_dated_events(with_actor(events)))
        .select("zone_id", "date", "user_id")
        .distinct()
    )


def count_active_users(
    events: DataFrame, zones: ZoneMap, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count distinct users per zone and active date over each rolling window in `window_days`, as `users_<days>d`.

    A visit counts from its date until it leaves the window or the user's next visit supersedes it. A running
    sum of these entries and exits gives exact counts without exploding each row to every day of the window.
    """
    visits = get_daily_active_users(events, zones).selectExpr(
        "*",
        "lead(date) OVER (PARTITION BY zone_id, user_id ORDER BY date) AS next_visit",
    )
    exits_sql = ", ".join(
        f"least(date_add(date, {days}), next_visit), {days}" for days in window_days
    )
    deltas = visits.selectExpr(
        "zone_id",
        f"stack({len(window_days) + 1}, date, 0, {exits_sql}) AS (date, leaves)",
    )
    net_exprs = {
        f"net_{days}": f"count_if(leaves = 0) - count_if(leaves = {days})"
        for days in window_days
    }
    daily = deltas.groupBy("zone_id", "date").agg(
        *aliased_exprs(is_active="bool_or(leaves = 0)", **net_exprs)
    )
    totals = [
        f"sum(net_{days}) OVER (PARTITION BY zone_id ORDER BY date) AS users_{days}d"
        for days in window_days
    ]
    return (
        daily.selectExpr("zone_id", "date", "is_active", *totals)
        .filter("is_active")
        .drop("is_active")
    )


def compute_cohort_retention(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by the zone and week of each sender's first message."""
    sent = zones.match(filter_dated_events(filter_sent_messages(events))).select(
        "*", week_start()
    )
    weekly = min_per_key(
        sent, ["user_id", "week", "zone_id"], ["date", "message_id"]
    ).selectExpr(
        "*",
        "min(struct(date, message_id, zone_id, week)) OVER (PARTITION BY user_id) AS debut",
    )
    cohort = aliased_exprs(
        zone_id="debut.zone_id",
        cohort_week="debut.week",
        week_no="int(datediff(week, debut.week) DIV 7)",
    )
    counts = (
        weekly.groupBy("user_id", *cohort)
        .agg(F.expr("bool_or(zone_id = debut.zone_id) AS in_zone"))
        .groupBy("zone_id", "cohort_week", "week_no")
        .agg(
            *aliased_exprs(active_users="count(*)", active_in_zone="count_if(in_zone)")
        )
    )
    size_sql = (
        "max(active_users) OVER (PARTITION BY zone_id, cohort_week) AS cohort_size"
    )
    cohort_stats = counts.selectExpr(
        "zone_id", "cohort_week", "week_no", size_sql, "active_users", "active_in_zone"
    )
    return cohort_stats.selectExpr("*", "active_users / cohort_size AS retention")


def count_residents_and_visitors(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count residents, visitors and senders with no home zone per zone and month, and find the top visitor origin.

    A sender's home zone is the zone of their latest stay of at least one day, which is the zone of their
    last message before their last active date.
    """
    sent = zones.match(filter_dated_events(filter_sent_messages(events)))
    overnight_sql = "if(date < last_date, struct(date, message_id, zone_id), NULL)"
    senders = (
        sent.groupBy("user_id", "date", "zone_id")
        .agg(F.expr("max(message_id) AS message_id"))
        .selectExpr("*", "max(date) OVER (PARTITION BY user_id) AS last_date")
        .selectExpr(
            "*", f"max({overnight_sql}) OVER (PARTITION BY user_id) AS overnight"
        )
        .select(
            "user_id", "zone_id", month_start(), F.expr("overnight.zone_id AS home")
        )
        .distinct()
    )
    counts_by_home = senders.groupBy("zone_id", "month", "home").agg(
        F.expr("count(*) AS senders")
    )
    return counts_by_home.groupBy("zone_id", "month").agg(
        *aliased_exprs(
            residents="sum(if(home = zone_id, senders, 0))",
            visitors="sum(if(home != zone_id, senders, 0))",
            no_home="sum(if(home IS NULL, senders, 0))",
            top_origin="min_by(home, struct(-senders, home)) FILTER (WHERE home != zone_id)",
        )
    )


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts per zone, for tracking engagement."""
    data = Dataset(spark, data_dir)
    return count_active_users(data.events(), data.zones())


def zone_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention of each zone's sender cohorts, with active counts overall and within the zone."""
    data = Dataset(spark, data_dir)
    return compute_cohort_retention(data.events(), data.zones())


def zone_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly resident and visitor counts per zone, with the most common home zone of its visitors."""
    data = Dataset(spark, data_dir)
    return count_residents_and_visitors(data.events(), data.zones())
