"""The user mart: each sender's current city, home city, travel history and last activity time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs, evaluate_once
from waypost.functions.times import parse_utc_timestamp
from waypost.operators.extremes import min_per_key, max_per_key
from waypost.operators.sequences import Sequences
from waypost.operators.zone_map import ZoneMap
from waypost.plans.marts.job import MartJob
from waypost.plans.selections import filter_sent_messages
from waypost.storage.scratch import new_scratch_path

FOLDER = "mart_users"

# Prepended to a city name to form the mart's time zone name.
TIMEZONE_PREFIX = "Australia/"

# Deduplication order: for each message id, keep the row that sorts first by these columns.
PRECEDENCE_COLUMNS = {
    "distance": "double",
    "zone_id": "string",
    "date": "date",
    "user_id": "bigint",
    "datetime": "string",
    "city": "string",
}


def deduplicate_messages(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return one row per message id with its nearest city, as `message_id` plus `PRECEDENCE_COLUMNS`.

    A message without a valid position is assigned to the city with the lowest id.
    """
    return min_per_key(
        zones.annotate_or_first(filter_sent_messages(events)),
        ["message_id"],
        list(PRECEDENCE_COLUMNS),
    )


def build_message_order(messages: DataFrame) -> Sequences:
    """Build the per-sender message ordering, with slice boundaries fitted to `messages`."""
    return Sequences.fit(messages, "user_id", ["date", "message_id"])


def user_profiles(
    kept: DataFrame, ordering: Sequences, timezone_prefix: str = TIMEZONE_PREFIX
) -> DataFrame:
    """Build the mart's rows from the output of `deduplicate_messages`, in one sorted pass per sender."""
    city_changes = "zip_with(route, slice(route, 2, size(route)), (before, city) -> if(city = before, NULL, city))"
    profiles = _with_home_city(_build_itineraries(kept, ordering)).selectExpr(
        "*", f"filter({city_changes}, c -> c IS NOT NULL) AS moves"
    )
    return profiles.select(
        "user_id",
        F.expr("try_element_at(route, -1) AS act_city"),
        "home_city",
        F.expr("nullif(bigint(size(moves)), 0) AS travel_count"),
        F.expr("if(size(moves) > 0, moves, NULL) AS travel_array"),
        *_last_activity_columns(timezone_prefix),
    )


def _build_itineraries(kept: DataFrame, ordering: Sequences) -> DataFrame:
    """Aggregate to one row per sender, collecting only the messages that determine their profile.

    These are city changes, the first message, the first dated message, and the first on each of the last two dates.
    `route` lists their cities in order, which the mart needs anyway. `visits` lists their distinct (date, city)
    pairs, so its size is bounded by the date range. `latest` is the message with the greatest device time.
    """
    ordered_window = f"OVER ({ordering.window})"
    unbounded_window = f"OVER ({ordering.window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    flagged = ordering.spread(
        kept.select("user_id", "date", "message_id", "city", "datetime")
    ).selectExpr(
        "*",
        f"NOT city <=> lag(city) {ordered_window} AS is_move",
        f"lag(date) {ordered_window} AS date_before",
        f"datetime = max(datetime) {unbounded_window} AS is_latest",
    )
    is_new_date = "NOT date <=> date_before"
    penultimate_date = f"max(if({is_new_date}, date_before, NULL)) {unbounded_window}"
    is_stop = f"is_move OR ({is_new_date} AND (date_before IS NULL OR date >= {penultimate_date})) AS is_stop"
    agg_exprs = aliased_exprs(
        stops="sort_array(collect_list(struct(date, message_id, city)) FILTER (WHERE is_stop))",
        latest="max(struct(datetime, message_id, city)) FILTER (WHERE is_latest)",
    )
    visits_expr = "array_distinct(arrays_zip(stops.date, stops.city)) AS visits"
    slice_itineraries = (
        flagged.filter(f"is_move OR {is_new_date} OR is_latest")
        .selectExpr("*", is_stop)
        .filter("is_stop OR is_latest")
        .groupBy(*ordering.parts)
        .agg(*agg_exprs)
        .selectExpr(*ordering.parts, "stops.city AS route", visits_expr, "latest")
    )
    if not ordering.hot_keys:
        return slice_itineraries
    return slice_itineraries.groupBy("user_id").agg(
        *aliased_exprs(
            route="flatten(sort_array(collect_list(struct(slice, route))).route)",
            visits="flatten(sort_array(collect_list(struct(slice, visits))).visits)",
            latest="max(latest)",
        )
    )


def _with_home_city(itineraries: DataFrame) -> DataFrame:
    """Add `home_city`: the city of the latest stay (see `build_city_stays`) of at least one day.

    A stay qualifies if and only if it is the final stay on a date other than the sender's last. The latest
    such stay is therefore in the city reached last on the penultimate date (column `eve`). If it continues
    uninterrupted from the sender's undated messages, its duration is undefined and `home_city` is null.
    """

    def build_cities_expr(date_condition: str) -> str:
        return (
            f"array_distinct(filter(visits, visit -> visit.date {date_condition}).city)"
        )

    def build_last_city_expr(date_condition: str) -> str:
        return f"try_element_at({build_cities_expr(date_condition)}, -1)"

    penultimate_date = evaluate_once(
        F.expr("array_max(array_remove(visits.date, array_max(visits.date)))")
    )
    is_undated_stay = f"visits[0].date IS NULL AND {build_cities_expr('<= eve')} = array({build_last_city_expr('IS NULL')})"
    home_city_expr = F.expr(
        f"if({is_undated_stay}, NULL, {build_last_city_expr('= eve')})"
    )
    return itineraries.withColumn("eve", penultimate_date).withColumn(
        "home_city", home_city_expr
    )


def build_user_mart(
    events: DataFrame, zones: ZoneMap, timezone_prefix: str = TIMEZONE_PREFIX
) -> DataFrame:
    """Build the user mart, with one row per sender.

    `act_city` is the city of their last message and `home_city` that of their latest stay of a day
    or more. `travel_array` lists every city change in order and `travel_count` is its length;
    both are null for senders who never moved. `time` is their greatest device time, or null if that
    is malformed, and `timezone` is derived from that message's city.
    """
    return user_profiles(
        deduplicate_messages(events, zones),
        build_message_order(filter_sent_messages(events)),
        timezone_prefix,
    )


def build_city_stays(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Return each sender's contiguous stays in one city, numbered from 1, with their duration in days.

    Only the first message per date and city is used, so same-day returns are ignored and each
    window partition holds at most dates times cities rows. A stay ends when the next one starts,
    and the last one ends on the sender's last date.
    """
    ordered_window = "OVER (PARTITION BY user_id ORDER BY date, message_id)"
    arrivals = min_per_key(
        deduplicate_messages(events, zones), ["user_id", "date", "city"], ["message_id"]
    )
    stay_starts = arrivals.selectExpr(
        "*",
        f"NOT city <=> lag(city) {ordered_window} AS enters",
        "max(date) OVER (PARTITION BY user_id) AS last_date",
    ).filter("enters")
    return stay_starts.selectExpr(
        "user_id",
        f"row_number() {ordered_window} AS stay_no",
        "city",
        "date",
        f"lead(date) {ordered_window} AS dt_of_city_change",
        f"datediff(coalesce(lead(date) {ordered_window}, last_date), date) AS days_in_city",
    )


def build_act_cities(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute only the mart's `act_city`, using a single max aggregation per sender."""
    latest_messages = max_per_key(
        deduplicate_messages(events, zones), ["user_id"], ["date", "message_id", "city"]
    )
    return latest_messages.selectExpr("user_id", "city AS act_city")


def build_home_cities(events: DataFrame, zones: ZoneMap) -> DataFrame:
    """Compute only the mart's `home_city`, for the senders who have one."""
    long_stays = build_city_stays(events, zones).filter("days_in_city >= 1")
    return max_per_key(long_stays, ["user_id"], ["stay_no", "city"]).selectExpr(
        "user_id", "city AS home_city"
    )


def build_last_activity(
    events: DataFrame, zones: ZoneMap, timezone_prefix: str = TIMEZONE_PREFIX
) -> DataFrame:
    """Compute only the mart's `time` and `timezone`, for the senders with a device time."""
    timestamped_by_user = (
        deduplicate_messages(events, zones)
        .filter("datetime IS NOT NULL")
        .groupBy("user_id")
    )
    latest_messages = timestamped_by_user.agg(
        F.expr("max(struct(datetime, message_id, city)) AS latest")
    )
    return latest_messages.select("user_id", *_last_activity_columns(timezone_prefix))


def _last_activity_columns(timezone_prefix: str) -> list[Column]:
    activity_time = F.timestamp_seconds(parse_utc_timestamp("latest.datetime"))
    return [
        activity_time.alias("time"),
        F.concat(F.lit(timezone_prefix), "latest.city").alias("timezone"),
    ]


write_user_mart = MartJob(build_user_mart)


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one profile per sender, for products that personalise content by current and home city."""
    dataset = Dataset(spark, data_dir)
    return write_user_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        f"{new_scratch_path(spark, 'marts')}/{FOLDER}",
    )


def message_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated messages that the user mart is built from, for tracing city assignments."""
    dataset = Dataset(spark, data_dir)
    deduplicated = deduplicate_messages(dataset.events(), dataset.zones())
    return deduplicated.selectExpr(
        "message_id", "user_id", "date", "zone_id AS city_id", "city", "distance"
    )


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's numbered stays and their durations, which explain the choice of home city."""
    dataset = Dataset(spark, data_dir)
    return build_city_stays(dataset.events(), dataset.zones())


def act_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each sender's last message."""
    dataset = Dataset(spark, data_dir)
    return build_act_cities(dataset.events(), dataset.zones())


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home city of each sender who has one."""
    dataset = Dataset(spark, data_dir)
    return build_home_cities(dataset.events(), dataset.zones())


def travel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities that each travelling sender moved to, in order."""
    dataset = Dataset(spark, data_dir)
    return (
        build_user_mart(dataset.events(), dataset.zones())
        .select("user_id", "travel_count", "travel_array")
        .dropna()
    )


def last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest device time of each sender who has one, and the time zone name of that message."""
    dataset = Dataset(spark, data_dir)
    return build_last_activity(dataset.events(), dataset.zones())
