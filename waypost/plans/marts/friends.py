"""The friend mart: users who share a channel, have never messaged each other and were last seen nearby."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.operators.joins import repeat_rows
from waypost.operators.zone_map import ZoneMap
from waypost.plans.marts.job import MartJob
from waypost.plans.social import PAIR_KEYS, Neighbourhood, symmetrize_pairs
from waypost.storage.scratch import new_scratch_path

OUTPUT_DIR = "mart_friends"


def build_friend_mart(
    events: DataFrame,
    zones: ZoneMap,
    as_of: datetime | None = None,
    unique_pairs: bool = False,
) -> DataFrame:
    """Build friend suggestions in both directions, with the name of the left user's city in `zone_id`.

    A pair appears once for each pair of subscription events that put its users in the same channel, or
    only once with `unique_pairs`. `processed_dttm` is `as_of`, which defaults to the current timestamp.
    """
    neighbourhood = Neighbourhood.of(events, zones=zones)
    pairs = neighbourhood.suggested_pairs(details=["city"]).select(
        *PAIR_KEYS, "city_left", "city_right", "join_pairs"
    )
    pairs = symmetrize_pairs(pairs).selectExpr(
        *PAIR_KEYS, "city_left AS city", "join_pairs"
    )
    suggestions = (
        pairs
        if unique_pairs
        else repeat_rows(pairs, "join_pairs", neighbourhood.most_joins**2)
    )
    processed_at = F.current_timestamp() if as_of is None else F.lit(as_of)
    return suggestions.select(
        *PAIR_KEYS, processed_at.alias("processed_dttm"), F.expr("city AS zone_id")
    )


write_friend_mart = MartJob(build_friend_mart)


def friend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return friend suggestions: members of a channel with no prior contact, last seen at most 1 km apart."""
    dataset = Dataset(spark, data_dir)
    return write_friend_mart(
        spark,
        dataset.events_path,
        dataset.cities_path,
        f"{new_scratch_path(spark, 'marts')}/{OUTPUT_DIR}",
    )


def near_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend mart's pairs with the distance between the two users."""
    neighbourhood = Neighbourhood.of(Dataset(spark, data_dir).events())
    pairs = symmetrize_pairs(
        neighbourhood.suggested_pairs().selectExpr(
            *PAIR_KEYS, "distance_km AS distance", "join_pairs"
        )
    )
    return repeat_rows(pairs, "join_pairs", neighbourhood.most_joins**2)
