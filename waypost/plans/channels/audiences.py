"""Channel popularity by zone, audience overlap and subscriber similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.extremes import top_n_per_key
from waypost.operators.joins import balanced_join, lookup_join
from waypost.operators.sets import ItemCooccurrence, set_digest, find_similar_sets
from waypost.operators.zone_map import ZoneMap
from waypost.plans.social import memberships, positions
from waypost.storage.scratch import materialize, materialize_measured

# 2**13 HyperLogLog buckets give a standard error of 1.2%; small channels take only 4 bytes per member.
_AUDIENCE_SKETCH_BITS = 13

# Broadcast the sketches of this many of the largest channels (at most 32 MiB) to avoid shuffling them.
_MAX_BROADCAST_SKETCHES = 4_000


def _build_channel_sets(events: DataFrame) -> DataFrame:
    return materialize(memberships(events).toDF("owner", "item"), "memberships")


def rank_zone_channels(events: DataFrame, zones: ZoneMap, top_n: int = 10) -> DataFrame:
    """Return the `top_n` channels in each zone by number of members with a known position.

    `lift` is the channel's share of the zone's members divided by its share of all members.
    """
    user_zones = zones.match(positions(events)).select("user_id", "zone_id")
    members = materialize(
        memberships(events).join(user_zones, "user_id"), "zoned-members"
    )
    zone_sizes, metrics = materialize_measured(
        members.groupBy("zone_id").agg(F.expr("count(DISTINCT user_id) AS users")),
        "zone-sizes",
        users="sum(users)",
    )
    member_counts = (
        members.groupBy("zone_id", "channel_id")
        .agg(F.expr("count(*) AS members"))
        .selectExpr(
            "*",
            f"sum(members) OVER (PARTITION BY channel_id) / {metrics['users'] or 1} AS overall_share",
        )
    )
    return (
        top_n_per_key(member_counts, ["zone_id"], "members DESC, channel_id", top_n)
        .join(zone_sizes, "zone_id")
        .selectExpr(
            "zone_id",
            "rank",
            "channel_id",
            "members",
            "members / users / overall_share AS lift",
        )
    )


def find_overlapping_channels(
    events: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each channel's `top_n` most similar channels by Jaccard similarity of their members."""
    overlaps = ItemCooccurrence(_build_channel_sets(events)).best(top_n, min_shared)
    return overlaps.toDF(
        "channel_id", "rank", "other_channel", "shared_members", "jaccard"
    )


def find_similar_subscribers(
    events: DataFrame, threshold: float = 0.5, min_channels: int = 3
) -> DataFrame:
    """Find all user pairs with at least `min_channels` channels each and Jaccard similarity >= `threshold`."""
    pairs = find_similar_sets(_build_channel_sets(events), threshold, min_channels)
    return pairs.toDF("user_left", "user_right", "shared_channels", "jaccard")


def estimate_reach(events: DataFrame) -> DataFrame:
    """Return each member's channel count and the approximate number of other users who share a channel.

    The channels' HyperLogLog sketches are merged once per distinct set of channels, and the estimate
    is clamped between the largest channel size and the sum of the sizes. No user pairs are generated.
    """
    members = materialize(memberships(events), "memberships")
    summary_expr = f"struct(count(*) AS size, hll_sketch_agg(user_id, {_AUDIENCE_SKETCH_BITS}) AS sketch) AS summary"
    sketches = materialize(
        members.groupBy("channel_id").agg(F.expr(summary_expr)), "channel-sketches"
    )
    large_sketches = materialize(
        sketches.orderBy(F.desc("summary.size")).limit(_MAX_BROADCAST_SKETCHES),
        "large-sketches",
    )
    small_sketches = sketches.join(
        F.broadcast(large_sketches.select("channel_id")), "channel_id", "left_anti"
    )

    users = members.groupBy("user_id").agg(
        F.expr("count(*) AS channels"), set_digest("channel_id").alias("kind")
    )
    users = materialize(users, "channel-sets")
    representative_users = users.groupBy("kind").agg(F.expr("min(user_id) AS user_id"))
    distinct_sets = lookup_join(members, representative_users, ["user_id"]).drop(
        "user_id"
    )
    clamped_estimate = "least(greatest(hll_sketch_estimate(hll_union_agg(sketch)), max(size)), sum(size))"
    reach_by_set = (
        balanced_join(distinct_sets, small_sketches, ["channel_id"], "left")
        .repartition("kind")
        .join(
            F.broadcast(large_sketches.toDF("channel_id", "large_summary")),
            "channel_id",
            "left",
        )
        .selectExpr("kind", "inline(array(coalesce(summary, large_summary)))")
        .groupBy("kind")
        .agg(*aliased_exprs(reach=f"{clamped_estimate} - 1"))
    )
    return lookup_join(users, reach_by_set, ["kind"]).select(
        "user_id", "channels", "reach"
    )


def zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's top ten channels, with lift to distinguish local from global popularity."""
    dataset = Dataset(spark, data_dir)
    return rank_zone_channels(dataset.events(), dataset.zones())


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's ten most similar channels by membership."""
    return find_overlapping_channels(Dataset(spark, data_dir).events())


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs who share at least half of their combined channels, regardless of location."""
    return find_similar_subscribers(Dataset(spark, data_dir).events())


def co_subscriber_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's number of distinct co-subscribers using HyperLogLog sketches."""
    return estimate_reach(Dataset(spark, data_dir).events())
