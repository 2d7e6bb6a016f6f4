"""Spatial activity metrics: daily volume anomalies per zone, activity per locality and a density grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import is_valid_position
from waypost.functions.times import month_start
from waypost.operators.nearest import with_nearest_place
from waypost.operators.zone_map import ZoneMap
from waypost.plans.selections import filter_dated_events
from waypost.storage.scratch import materialize_measured


def score_daily_volume(
    events: DataFrame, zones: ZoneMap, baseline_days: int = 28
) -> DataFrame:
    """Compute the z-score of each zone's daily event count against the preceding `baseline_days` days.

    Days without events count as zero, so outages are detected as well as spikes. The baseline and score
    are null until a full window is available. The score is also null if the window has zero variance.
    """
    counts = zones.match(filter_dated_events(events)).groupBy("zone_id", "date").count()
    counts, date_range = materialize_measured(
        counts,
        "daily-volume",
        first="coalesce(min(unix_date(date)), 0)",
        last="coalesce(max(unix_date(date)), 0)",
    )
    all_days = F.expr(f"explode(sequence({date_range['first']}, {date_range['last']}))")
    date_spine = counts.select("zone_id").distinct().withColumn("day", all_days)
    filled = date_spine.selectExpr("zone_id", "date_from_unix_date(day) AS date").join(
        counts, ["zone_id", "date"], "left"
    )
    window = f"OVER (PARTITION BY zone_id ORDER BY date ROWS BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    return (
        filled.selectExpr("zone_id", "date", "coalesce(count, 0) AS event_count")
        .selectExpr(
            "*",
            f"if(count(*) {window} = {baseline_days}, avg(event_count) {window}, NULL) AS baseline",
            f"if(min(event_count) {window} < max(event_count) {window}, stddev(event_count) {window}, NULL) AS spread",
        )
        .selectExpr(
            "zone_id",
            "date",
            "event_count",
            "baseline",
            "(event_count - baseline) / spread AS score",
        )
    )


def count_locality_activity(events: DataFrame, localities: DataFrame) -> DataFrame:
    """Aggregate events, users and distances by nearest locality and month. Supports any number of localities."""
    located = (
        filter_dated_events(events)
        .filter(is_valid_position())
        .select(month_start(), "actor", "lat", "lon")
    )
    agg_exprs = aliased_exprs(
        event_count="count(*)",
        user_count="count(DISTINCT actor)",
        mean_km="avg(distance_km)",
        max_km="max(distance_km)",
    )
    return (
        with_nearest_place(located, localities)
        .groupBy(F.expr("place_id AS locality_id"), "month")
        .agg(*agg_exprs)
    )


def build_density_grid(
    events: DataFrame, zoom_levels: Sequence[int] = (0, 3, 6)
) -> DataFrame:
    """Compute event count, user count and mean position per grid cell, with 2**zoom cells per degree at each zoom.

    Events are pre-aggregated by user and cell at the highest zoom level, then rolled up to the coarser levels.
    """
    max_zoom = max(zoom_levels)
    per_user = (
        events.filter(is_valid_position())
        .groupBy(
            "actor",
            *aliased_exprs(
                y=f"floor(lat * {2**max_zoom})", x=f"floor(lon * {2**max_zoom})"
            ),
        )
        .agg(*aliased_exprs(events="count(*)", lat_sum="sum(lat)", lon_sum="sum(lon)"))
    )
    cell_keys = aliased_exprs(
        cells_per_degree="shiftleft(1, zoom)",
        cell_y=f"int(shiftright(y, {max_zoom} - zoom))",
        cell_x=f"int(shiftright(x, {max_zoom} - zoom))",
    )
    agg_exprs = aliased_exprs(
        event_count="sum(events)",
        user_count="count(DISTINCT actor)",
        mean_lat="sum(lat_sum) / sum(events)",
        mean_lon="sum(lon_sum) / sum(events)",
    )
    return (
        per_user.withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy(*cell_keys)
        .agg(*agg_exprs)
    )


def zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic anomaly scores per zone, for alerting on spikes and outages."""
    data = Dataset(spark, data_dir)
    return score_daily_volume(data.events(), data.zones())


def locality_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and user counts per locality and month, for analysis below city granularity."""
    data = Dataset(spark, data_dir)
    return count_locality_activity(data.events(), data.localities())


def event_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and user counts for grid cells of 1, 1/8 and 1/64 degree, for rendering as map tiles."""
    return build_density_grid(Dataset(spark, data_dir).events())
