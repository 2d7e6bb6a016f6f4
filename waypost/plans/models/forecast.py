"""Forecast each zone's daily active users as a level times a weekday seasonal factor.

The level is an exponentially weighted mean, so it follows a trend without overreacting to an outlier week.
A zone's weekday factors are shrunk towards the global factors, which dominate for zones with little data.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import LAST_STORED_DAY, Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.zone_map import ZoneMap
from waypost.plans.zones.audience import get_daily_active_users
from waypost.storage.scratch import materialize_measured

_HALF_LIFE_DAYS = 28

# Prior strength: the global weekday factors count as this many of the zone's own users on each weekday.
_PRIOR_USERS = 200


def count_daily_users(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count daily active users as (zone_id, date, users), omitting days with no activity."""
    return (
        get_daily_active_users(events, zones)
        .groupBy("zone_id", "date")
        .agg(F.expr("count(*) AS users"))
    )


def forecast_daily_users(
    events: DataFrame, zones: ZoneMap, cutoff_date: dt.date, days: int = 14
) -> DataFrame:
    """Return (zone_id, date, forecast) for the `days` after `cutoff_date`, fitted on events through that date."""
    cutoff_sql = f"DATE'{cutoff_date}'"
    history = count_daily_users(
        events.filter(f"date <= {cutoff_sql}"), zones
    ).selectExpr("*", f"datediff({cutoff_sql}, date) AS age")
    history, metrics = materialize_measured(
        history, "daily-users", oldest="coalesce(max(age), 0)"
    )
    model = _fit_weekly_seasonality(_compute_weekday_totals(history, metrics["oldest"]))
    horizon = model.selectExpr("*", f"explode(sequence(1, {days})) AS ahead").filter(
        "pmod(-ahead, 7) = weekday"
    )
    return horizon.selectExpr(
        "zone_id",
        f"date_add({cutoff_sql}, ahead) AS date",
        "level * factor AS forecast",
    )


def _compute_weekday_totals(history: DataFrame, max_age: int) -> DataFrame:
    """Sum weighted `users` and days (`exposure`) per zone and `weekday` (age modulo 7), including inactive days."""
    ages = F.expr(f"explode(sequence(0, {max(max_age, 6)}))")
    calendar = history.select("zone_id").distinct().withColumn("age", ages)
    weight_sql = f"if(age <= {max_age}, pow(0.5, age / {_HALF_LIFE_DAYS}), 0)"
    return (
        calendar.selectExpr("*", "0L AS users", "1 AS days")
        .union(history.selectExpr("zone_id", "age", "users", "0"))
        .groupBy("zone_id", F.expr("pmod(age, 7) AS weekday"))
        .agg(
            *aliased_exprs(
                users=f"sum(users * {weight_sql})", exposure=f"sum(days * {weight_sql})"
            )
        )
    )


def _fit_weekly_seasonality(weekday_totals: DataFrame) -> DataFrame:
    """Add the zone's `level` and the weekday's `factor` to the output of `_compute_weekday_totals`."""
    zone_window = "OVER (PARTITION BY zone_id)"
    weekday_window = "OVER (PARTITION BY weekday)"
    factor_sql = f"(users + {_PRIOR_USERS} * common_factor) / (level * exposure + {_PRIOR_USERS})"
    return (
        weekday_totals.selectExpr(
            "*", f"try_divide(sum(users) {weekday_window}, exposure) AS common_rate"
        )
        .selectExpr(
            "*",
            f"coalesce(try_divide(common_rate, avg(common_rate) {zone_window}), 1) AS common_factor",
            f"sum(users) {zone_window} / sum(exposure) {zone_window} AS level",
        )
        .selectExpr("*", f"{factor_sql} AS factor")
    )


def zone_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily active users per zone for two weeks after the stored events, with actuals from the feed."""
    dataset = Dataset(spark, data_dir)
    zones = dataset.zones()
    actuals = count_daily_users(dataset.feed(), zones).withColumnRenamed(
        "users", "actual"
    )
    forecast = forecast_daily_users(dataset.events(), zones, LAST_STORED_DAY)
    return forecast.join(actuals, ["zone_id", "date"], "left").fillna(0, "actual")
