"""Origin-destination flows, round trips, frequent routes and relocations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import haversine_km
from waypost.functions.times import month_start
from waypost.operators.extremes import mode_per_key
from waypost.operators.zone_map import ZoneMap
from waypost.plans.travel.tracks import Tracks, get_track_points
from waypost.settings import KEY_ROWS


def count_travel_flows(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Count moves and distinct travellers per month, origin and destination, with the distance between zone centres."""
    grouped_moves = (
        Tracks(events, zones)
        .moves()
        .groupBy(month_start(), "from_zone", F.expr("zone_id AS to_zone"))
    )
    centres = zones.places.select("id", "lat", "lon")
    distance = haversine_km("from_lat", "from_lon", "to_lat", "to_lon").alias(
        "distance_km"
    )
    return (
        grouped_moves.agg(
            *aliased_exprs(moves="count(*)", travellers="count(DISTINCT user_id)")
        )
        .join(centres.toDF("from_zone", "from_lat", "from_lon"), "from_zone")
        .join(centres.toDF("to_zone", "to_lat", "to_lon"), "to_zone")
        .select("month", "from_zone", "to_zone", "moves", "travellers", distance)
    )


def find_base_zones(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return (user_id, base_zone): the zone each sender messaged from on the most dates. Ties go to the lowest id."""
    active_days = (
        get_track_points(events, zones).select("user_id", "zone_id", "date").distinct()
    )
    return mode_per_key(active_days, ["user_id"], "zone_id").selectExpr(
        "user_id", "zone_id AS base_zone"
    )


def find_round_trips(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return one row per run of stays between two stays in the sender's base zone, numbered from 1."""
    tracks = Tracks(events, zones)
    arrivals = tracks.order.settle(
        tracks.order.attach(tracks.arrivals(), find_base_zones(events, zones))
    )
    numbered_arrivals = tracks.order.scan(
        arrivals,
        running={"trip_no": "int(zone_id = base_zone)"},
        following={"back_on": "if(zone_id = base_zone, date, NULL)"},
    )
    trip_stops = numbered_arrivals.filter(
        "zone_id != base_zone AND trip_no > 0 AND back_on IS NOT NULL"
    )
    return trip_stops.groupBy(
        "user_id", F.expr("int(trip_no) AS trip_no"), "base_zone"
    ).agg(
        *aliased_exprs(
            left_on="min(date)",
            back_on="min(back_on)",
            route="sort_array(collect_list(struct(date, message_id, zone_id))).zone_id",
        )
    )


def find_frequent_routes(
    events: DataFrame,
    zones: ZoneMap,
    min_stops: int = 3,
    max_stops: int = 5,
    min_travellers: int = 2,
) -> DataFrame:
    """Find sequences of consecutive stays shared by at least `min_travellers` senders, as zone ids joined by '>'."""
    tracks = Tracks(events, zones)
    stays = tracks.order.scan(
        tracks.order.settle(tracks.arrivals()), running={"stay_no": "1"}
    )

    # Partition the window into pages of stays. Each page overlaps the start of the next, so routes can cross pages.
    page_size = max(KEY_ROWS.of(events.sparkSession), max_stops)
    pages_sql = f"sequence(greatest(stay_no - {max_stops - 1}, 0) DIV {page_size}, stay_no DIV {page_size})"
    page_window = "OVER (PARTITION BY user_id, page ORDER BY stay_no)"
    next_zones_sql = ", ".join(
        f"lead(zone_id, {offset}) {page_window}" for offset in range(1, max_stops)
    )
    occurrences = (
        stays.selectExpr(
            "user_id", "stay_no", "zone_id", f"explode({pages_sql}) AS page"
        )
        .selectExpr("*", f"array(zone_id, {next_zones_sql}) AS ahead")
        .filter(f"page = stay_no DIV {page_size}")
        .selectExpr(
            "user_id", "ahead", f"explode(sequence({min_stops}, {max_stops})) AS stops"
        )
        .filter("element_at(ahead, stops) IS NOT NULL")
    )
    return (
        occurrences.groupBy(
            F.expr("array_join(slice(ahead, 1, stops), '>') AS route"), "stops"
        )
        .agg(
            *aliased_exprs(travellers="count(DISTINCT user_id)", occurrences="count(*)")
        )
        .filter(f"travellers >= {min_travellers}")
    )


def find_relocations(
    events: DataFrame, zones: ZoneMap, min_days: int = 28
) -> DataFrame:
    """Find stays of at least `min_days` in a different zone from the sender's previous such stay."""
    stays = Tracks(events, zones).stays()
    # Long stays cannot overlap, so the date range bounds the size of each sender's window partition.
    return (
        stays.filter(f"days >= {min_days}")
        .selectExpr(
            "*",
            "lag(struct(zone_id, days)) OVER (PARTITION BY user_id ORDER BY date) AS before",
        )
        .filter("zone_id != before.zone_id")
        .selectExpr(
            "user_id",
            "date AS moved_on",
            "before.zone_id AS from_zone",
            "zone_id AS to_zone",
            "before.days AS days_before",
            "days AS days_after",
        )
    )


def city_travel_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly travel demand and distance for each origin-destination pair of zones."""
    dataset = Dataset(spark, data_dir)
    return count_travel_flows(dataset.events(), dataset.zones())


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round trip from a sender's base zone, with its dates and stops, for trip length analysis."""
    dataset = Dataset(spark, data_dir)
    return find_round_trips(dataset.events(), dataset.zones())


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes of three to five stops taken by multiple users, as input for route suggestions."""
    dataset = Dataset(spark, data_dir)
    return find_frequent_routes(dataset.events(), dataset.zones())


def relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes of residence, distinguished from trips by a stay of at least four weeks in both zones."""
    dataset = Dataset(spark, data_dir)
    return find_relocations(dataset.events(), dataset.zones())
