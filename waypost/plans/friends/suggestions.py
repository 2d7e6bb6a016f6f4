"""Explain, rank and evaluate friend suggestions."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.functions.geo import haversine_km
from waypost.operators.crowds import Crowds
from waypost.operators.extremes import top_n_per_key
from waypost.operators.joins import lookup_join
from waypost.operators.proximity import join_within_radius
from waypost.operators.sets import find_shared_items
from waypost.operators.zone_map import ZoneMap
from waypost.plans.social import (
    PAIR_KEYS,
    SUGGESTION_RADIUS_KM,
    Neighbourhood,
    symmetrize_pairs,
    count_membership_joins,
    get_messaged_pairs,
    positions,
)
from waypost.storage.scratch import materialize

# Rounding both coordinates to two decimals moves a position by less than this.
_PATCH_SIZE_KM = 0.8


def build_candidate_funnel(events: DataFrame) -> DataFrame:
    """Count each member's co-subscriptions: in total, with non-contacts, and with nearby non-contacts.

    A co-subscription is a pair of join events by different users in the same channel. Counts are
    aggregated per channel and per nearby dense group; only the few members in nearby sparse grid
    cells are compared pairwise. Pairs that exchanged messages are then subtracted; their number is
    bounded by the message count.
    """
    members = materialize(
        count_membership_joins(events).join(positions(events), "user_id", "left"),
        "memberships",
    )
    partial_counts = [
        _count_channel_pairs(members),
        _count_nearby_pairs(members),
        _count_messaged_pairs(members, get_messaged_pairs(events)),
    ]
    counts = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    ).fillna(0)
    return counts.groupBy("user_id").agg(
        *aliased_exprs(
            co_subscriptions="sum(pairs)",
            never_wrote="sum(pairs - in_touch)",
            within_1km="sum(nearby)",
        )
    )


def _count_channel_pairs(members: DataFrame) -> DataFrame:
    """Count co-subscriptions per membership, as (user_id, pairs)."""
    sizes = members.groupBy("channel_id").agg(F.expr("sum(times_joined) AS size"))
    return lookup_join(members, sizes, ["channel_id"]).selectExpr(
        "user_id", "times_joined * (size - times_joined) AS pairs"
    )


def _count_nearby_pairs(members: DataFrame) -> DataFrame:
    """Return (user_id, nearby) rows that sum to each user's co-subscriptions within the radius."""
    with_position = members.filter("lat IS NOT NULL")
    nearby_counts = (
        _build_dense_groups(with_position, "times_joined")
        .weights()
        .selectExpr("id AS user_id", "weight * nearby AS nearby")
    )
    return nearby_counts.union(
        with_position.selectExpr("user_id", "-times_joined * times_joined")
    )


def _build_dense_groups(
    members: DataFrame, weight_expr: str = "1L", on: Sequence[str] = ("channel_id",)
) -> Crowds:
    points = members.selectExpr(
        *on, "user_id AS id", "lat", "lon", f"{weight_expr} AS weight"
    )
    return Crowds.of(points, SUGGESTION_RADIUS_KM, on)


def _count_messaged_pairs(members: DataFrame, messaged_pairs: DataFrame) -> DataFrame:
    """Count co-subscriptions between users who exchanged messages, as (user_id, in_touch, nearby).

    `nearby` is negated so that summing subtracts these pairs from the nearby total.
    """
    sets = members.selectExpr(
        "user_id AS owner", "channel_id AS item", "times_joined AS times", "lat", "lon"
    )
    is_near = (
        haversine_km("lat_small", "lon_small", "lat_large", "lon_large")
        <= SUGGESTION_RADIUS_KM
    )
    pair_count = F.col("times_small") * F.col("times_large")
    return find_shared_items(messaged_pairs, PAIR_KEYS, sets).select(
        F.explode(F.array(*PAIR_KEYS)).alias("user_id"),
        pair_count.alias("in_touch"),
        F.when(is_near, -pair_count).alias("nearby"),
    )


def rank_suggestions(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each user's `top_n` suggestions, ranked by most shared channels, then by distance in whole metres.

    Candidates with one shared channel differ only in distance, so the nearest `top_n` per channel suffice.
    """
    neighbourhood = Neighbourhood.of(events).stored()
    multi_channel_pairs = symmetrize_pairs(
        neighbourhood.pairs_sharing_several().join(
            neighbourhood.in_touch, PAIR_KEYS, "left_anti"
        )
    )
    nearest = _build_dense_groups(neighbourhood.members).nearest(
        top_n, symmetrize_pairs(neighbourhood.in_touch).toDF("id", "other_id")
    )
    pairs = multi_channel_pairs.union(
        nearest.selectExpr("id", "other_id", "1L", "distance_km")
    ).groupBy(*PAIR_KEYS)
    pairs = pairs.agg(
        *aliased_exprs(
            shared_channels="max(shared_channels)", distance_km="min(distance_km)"
        )
    )
    order_by = "shared_channels DESC, floor(distance_km * 1000 + 0.5D), user_right"
    top_pairs = top_n_per_key(pairs, ["user_left"], order_by, top_n)
    return top_pairs.select(
        "user_left", "rank", "user_right", "shared_channels", "distance_km"
    )


def with_mutual_contacts(pairs: DataFrame, messaged_pairs: DataFrame) -> DataFrame:
    """Add the number of mutual contacts (`mutual_count`) and the Adamic-Adar `score` to materialized `pairs`.

    The score weights each mutual contact by 1 / ln(degree), so an account that messages everyone
    contributes little.
    """
    contacts = symmetrize_pairs(messaged_pairs).toDF("owner", "item")
    weights = (
        contacts.groupBy("item")
        .count()
        .filter("count > 1")
        .selectExpr("item", "1 / ln(count) AS weight")
    )
    mutual_contacts = find_shared_items(
        pairs.select(*PAIR_KEYS),
        PAIR_KEYS,
        materialize(lookup_join(contacts, weights, ["item"]), "contacts"),
    )
    scores = mutual_contacts.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(mutual_count="count(*)", score="sum(weight_small)")
    )
    return pairs.join(scores, PAIR_KEYS, "left").fillna(0, ["mutual_count", "score"])


def score_by_mutual_contacts(events: DataFrame) -> DataFrame:
    """Return every suggested pair with its mutual contact count and Adamic-Adar score."""
    neighbourhood = Neighbourhood.of(events).stored()
    pairs = materialize(
        neighbourhood.suggested_pairs().select(*PAIR_KEYS), "suggested-pairs"
    )
    return with_mutual_contacts(pairs, neighbourhood.in_touch)


def backtest_suggestions(
    events: DataFrame, later_events: DataFrame, zones: ZoneMap
) -> DataFrame:
    """Count suggested pairs and those that later exchanged messages, by zone and number of shared channels.

    Each pair is attributed to the zone of the user with the lower id. Nearby pairs are first counted
    per channel, assuming one shared channel and no earlier or later messages. Only the exceptions
    are enumerated and applied as corrections to this baseline.
    """
    neighbourhood = Neighbourhood.of(events, zones=zones)
    members = neighbourhood.members.select(
        "user_id", "channel_id", "lat", "lon", "zone_id"
    )
    user_zones = members.selectExpr("user_id AS user_left", "zone_id").distinct()
    corrections = lookup_join(
        _find_multi_channel_or_messaged_pairs(neighbourhood, later_events),
        user_zones,
        ["user_left"],
    ).selectExpr(
        "zone_id",
        "stack(2, 1L, -shared_channels, 0L, shared_channels, bigint(NOT wrote), bigint(wrote_later AND NOT wrote))",
    )
    baseline = _count_channel_pairs_by_zone(members).selectExpr(
        "zone_id", "1L AS shared_channels", "pairs", "0L AS converted"
    )
    totals = baseline.union(corrections).groupBy("zone_id", "shared_channels")
    totals = totals.agg(
        *aliased_exprs(suggested_pairs="sum(pairs)", converted_pairs="sum(converted)")
    )
    return totals.filter("suggested_pairs > 0").selectExpr(
        "*", "converted_pairs / suggested_pairs AS conversion"
    )


def _count_channel_pairs_by_zone(members: DataFrame) -> DataFrame:
    """Return (zone_id, pairs) rows counting each nearby pair once per shared channel, in the lower-id user's zone."""
    nearby_counts = (
        _build_dense_groups(members, on=["channel_id", "zone_id"])
        .weights()
        .select("zone_id", "nearby")
    )
    same_zone = nearby_counts.union(members.selectExpr("zone_id", "-1L")).groupBy(
        "zone_id"
    )

    # Cross-zone attribution depends on which user has the lower id, so these pairs are joined explicitly.
    users = materialize(members.drop("channel_id").distinct(), "zoned-users")
    zone_cells = users.selectExpr(
        "zone_id", "round(lat, 2) AS lat", "round(lon, 2) AS lon"
    ).distinct()
    nearby_zones = join_within_radius(
        users, zone_cells, SUGGESTION_RADIUS_KM + _PATCH_SIZE_KM
    ).filter("zone_id_left != zone_id_right")
    nearby_zones = nearby_zones.selectExpr(
        "user_id_left AS user_id", "zone_id_right AS zone_id"
    ).distinct()
    border_members = lookup_join(
        members.withColumnRenamed("zone_id", "home"), nearby_zones, ["user_id"]
    )
    cross_zone = join_within_radius(
        border_members, members, SUGGESTION_RADIUS_KM, on=["channel_id", "zone_id"]
    )
    cross_zone = (
        cross_zone.filter("user_id_left < user_id_right").groupBy("home_left").count()
    )
    return same_zone.agg(F.expr("sum(nearby) DIV 2 AS pairs")).union(cross_zone)


def _find_multi_channel_or_messaged_pairs(
    neighbourhood: Neighbourhood, later_events: DataFrame
) -> DataFrame:
    """Find nearby co-subscribers who share multiple channels or exchanged messages in either period.

    Returns the pair keys with `shared_channels` and the `wrote` and `wrote_later` flags.
    """
    messaged_pairs = neighbourhood.in_touch.withColumn("is_later", F.lit(False))
    messaged_pairs = messaged_pairs.union(
        get_messaged_pairs(later_events).withColumn("is_later", F.lit(True))
    )
    sets = neighbourhood.members.selectExpr(
        "user_id AS owner", "channel_id AS item", "lat", "lon"
    )
    is_near = (
        haversine_km("lat_small", "lon_small", "lat_large", "lon_large")
        <= neighbourhood.radius_km
    )
    messaged_pairs = (
        find_shared_items(messaged_pairs, PAIR_KEYS, sets)
        .filter(is_near)
        .groupBy(*PAIR_KEYS, "is_later")
        .count()
    )
    pairs = messaged_pairs.union(
        neighbourhood.pairs_sharing_several().selectExpr(
            *PAIR_KEYS, "NULL", "shared_channels"
        )
    )
    return pairs.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(
            shared_channels="max(count)",
            wrote="count_if(NOT is_later) > 0",
            wrote_later="count_if(is_later) > 0",
        )
    )


def friend_candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's remaining candidates after each friend mart filter, to explain low suggestion counts."""
    return build_candidate_funnel(Dataset(spark, data_dir).events())


def friend_top_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five suggestions, ranked by number of shared channels."""
    return rank_suggestions(Dataset(spark, data_dir).events())


def friend_mutual_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and score the mutual contacts of each suggested pair, for ranking and display."""
    return score_by_mutual_contacts(Dataset(spark, data_dir).events())


def friend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the suggestion rule by measuring the share of suggested pairs that exchange a message in the feed."""
    dataset = Dataset(spark, data_dir)
    return backtest_suggestions(dataset.events(), dataset.feed(), dataset.zones())
