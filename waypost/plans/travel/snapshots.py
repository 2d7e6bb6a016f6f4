"""Month-end snapshots of each sender's zone and move count, preserving history lost when the user mart is overwritten."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.times import month_start
from waypost.operators.zone_map import ZoneMap
from waypost.plans.travel.tracks import Tracks
from waypost.storage.folders import (
    rebalance_for_write,
    overwrite,
    overwrite_partitions,
    read_like,
)
from waypost.storage.scratch import (
    materialize_measured,
    new_scratch_path,
    scratch_scope,
)


def build_snapshots(
    events: DataFrame, zones: ZoneMap, end_month: dt.date | None = None
) -> DataFrame:
    """Return one row per sender and month, from their first month through `end_month`, forward-filling inactive months.

    `end_month` is the first day of a month and defaults to the latest month in any track.
    """
    if end_month:
        events = events.filter(F.col("date") < F.add_months(F.lit(end_month), 1))
    monthly_activity = (
        Tracks(events, zones)
        .turns(of="struct(zone_id, trunc(date, 'month'))")
        .groupBy("user_id", month_start())
    )
    monthly_activity, metrics = materialize_measured(
        monthly_activity.agg(
            *aliased_exprs(
                latest="max(struct(date, message_id, zone_id))",
                moves="count_if(zone_id != from_zone)",
            )
        ),
        "active-months",
        last_month="max(month)",
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY month)"
    last_month = F.lit(end_month or metrics["last_month"])
    month_ranges = monthly_activity.select(
        "*",
        F.expr(f"sum(moves) {user_window} AS travel_count"),
        F.coalesce(
            F.expr(f"add_months(lead(month) {user_window}, -1)"), last_month
        ).alias("until"),
    )
    return month_ranges.selectExpr(
        "*", "explode(sequence(0, int(months_between(until, month)))) AS silent"
    ).selectExpr(
        "user_id",
        "add_months(month, silent) AS month",
        "latest.zone_id",
        "latest.date AS last_seen",
        "travel_count",
    )


@scratch_scope()
def write_snapshots(
    events: DataFrame, zones: ZoneMap, path: str, month: dt.date | None = None
) -> DataFrame:
    """Write snapshots partitioned by month and read back `path`. If `month` is given, overwrite only that partition."""
    if month is None:
        return overwrite(
            rebalance_for_write(build_snapshots(events, zones), ["month"]),
            path,
            ["month"],
        )
    month = month.replace(day=1)
    snapshots = build_snapshots(events, zones, month).filter(F.col("month") == month)
    overwrite_partitions(snapshots, path, ["month"])
    return read_like(snapshots, path)


def user_city_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return monthly snapshots of each sender's zone and cumulative move count, for point-in-time joins."""
    dataset = Dataset(spark, data_dir)
    return write_snapshots(
        dataset.events(),
        dataset.zones(),
        new_scratch_path(spark, "user-city-snapshots"),
    )
