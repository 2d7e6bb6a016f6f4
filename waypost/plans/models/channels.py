"""Recommend channels from co-subscriptions, with an item-based nearest-neighbour model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.dataset import Dataset
from waypost.functions.columns import aliased_exprs
from waypost.operators.extremes import top_n_per_key
from waypost.operators.joins import balanced_join, lookup_join
from waypost.operators.sequences import Sequences
from waypost.operators.sets import ItemCooccurrence
from waypost.plans.social import memberships
from waypost.session import get_shuffle_partitions
from waypost.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Maximum popularity bonus added to a score. It breaks ties and backfills short recommendation lists.
_POPULARITY_WEIGHT = 1e-6

_DEPTH_GROWTH_FACTOR = 8

# Tolerance for comparing score bounds, so that floating-point error never prunes a tied candidate.
_SCORE_TOLERANCE = 1e-9


def recommend_channels(
    events: DataFrame, top_k: int = 5, first_depth: int = 20
) -> DataFrame:
    """Return the `top_k` best channels that each member has not joined, as (user_id, rank, channel_id, score).

    A channel's score for a user is the sum of its similarities to all of the user's channels, and the most
    popular channels fill any remaining slots. Uses Fagin's threshold algorithm: each of the user's channels
    contributes its `first_depth` nearest neighbours as candidates, and the search depth grows for as long
    as an unseen channel could still enter the user's top results. Only candidates that are not pruned by
    their score bounds are scored against all of the user's channels. The result is exact.
    """
    members = materialize(memberships(events).toDF("owner", "item"), "memberships")
    cooccurrence, popular = ItemCooccurrence(members), materialize(
        _get_popular_candidates(members, top_k), "popular-offers"
    )
    final_results = []
    depth = first_depth
    pending = True
    while pending:
        recommendations = _recommend_at_depth(
            members, cooccurrence, popular, top_k, depth
        )
        recommendations, metrics = materialize_measured(
            recommendations, "recommendations", undecided="count_if(NOT is_final)"
        )
        final_results.append(recommendations.filter("is_final"))
        if pending := metrics["undecided"]:
            pending_users = (
                recommendations.filter("NOT is_final").select("owner").distinct()
            )
            members, popular = (
                materialize(lookup_join(df, pending_users, ["owner"]), "open")
                for df in (members, popular)
            )
            depth *= _DEPTH_GROWTH_FACTOR
    return reduce(DataFrame.union, final_results).selectExpr(
        "owner AS user_id", "rank", "other AS channel_id", "score"
    )


def _recommend_at_depth(
    members: DataFrame,
    cooccurrence: ItemCooccurrence,
    popular: DataFrame,
    top_k: int,
    depth: int,
) -> DataFrame:
    """Return each user's top candidates at search depth `depth`, with `is_final` set if no deeper search is needed."""
    # `cutoff` is an upper bound on the similarity of channels beyond a neighbour list; it is null for a complete list.
    cutoff_expr = (
        f"max(if(rank > {depth}, jaccard, NULL)) OVER (PARTITION BY item) AS cutoff"
    )
    neighbours = cooccurrence.best(depth + 1, min_shared=1).selectExpr(
        "item", "rank", "other", "jaccard", cutoff_expr
    )
    neighbours, neighbour_count = materialize_with_count(
        neighbours.filter(f"rank <= {depth}"), "similar-channels"
    )
    cutoffs = neighbours.filter("rank = 1").select("item", "cutoff")
    unseen_bounds = lookup_join(
        members, cutoffs, ["item"], "left", cooccurrence.item_count
    ).groupBy("owner")
    unseen_bounds = materialize(
        unseen_bounds.agg(F.expr("round(sum(cutoff), 12) AS most_unseen")), "unseen"
    )

    # The join fans each membership out into many candidates, so even a small input is worth repartitioning.
    repartitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "owner", "item"
    )
    similar = lookup_join(
        repartitioned, neighbours.drop("rank"), ["item"], size=neighbour_count
    )
    candidates = materialize(
        _prune_candidates(similar, popular, members, unseen_bounds, top_k), "contenders"
    )

    user_window = "OVER (PARTITION BY owner)"
    is_final = f"most_unseen IS NULL OR (count(*) {user_window} = {top_k} AND min(score) {user_window} > most_unseen)"
    top_candidates = top_n_per_key(
        _score_candidates(candidates, members, cooccurrence),
        ["owner"],
        "score DESC, other",
        top_k,
    )
    return top_candidates.join(unseen_bounds, "owner").withColumn(
        "is_final", F.expr(is_final)
    )


def _prune_candidates(
    similar: DataFrame,
    popular: DataFrame,
    members: DataFrame,
    unseen_bounds: DataFrame,
    top_k: int,
) -> DataFrame:
    """Return the candidates (owner, other, bonus) whose score bounds could place them in a user's `top_k`.

    A candidate's lower bound is its sum over the neighbour lists that contain it; its upper bound adds the cutoffs
    of the user's other lists. It is pruned if its upper bound is below the lower bounds of `top_k` other candidates.
    If a user's candidates are split into slices, each slice uses its own threshold, which can only prune less.
    """
    excess_expr = "jaccard - coalesce(cutoff, 0) AS excess"
    candidates = (
        similar.selectExpr(
            "owner",
            "other",
            "jaccard",
            excess_expr,
            "0D AS bonus",
            "false AS is_joined",
        )
        .union(popular.selectExpr("owner", "item", "0D", "0D", "score", "false"))
        .union(members.selectExpr("owner", "item", "0D", "0D", "0D", "true"))
    )
    ordering = Sequences.fit(candidates, "owner", ["other"])
    agg_exprs = aliased_exprs(
        sure="sum(jaccard + bonus)",
        excess="sum(excess)",
        bonus="max(bonus)",
        is_joined="bool_or(is_joined)",
    )
    score_bounds = (
        ordering.spread(candidates)
        .groupBy(*ordering.parts, "other")
        .agg(*agg_exprs)
        .filter("NOT is_joined")
    )
    lower_bound_window = f"PARTITION BY {', '.join(ordering.parts)} ORDER BY sure DESC ROWS UNBOUNDED PRECEDING"
    with_threshold = score_bounds.selectExpr(
        "*", f"nth_value(sure, {top_k}) OVER ({lower_bound_window}) AS bar"
    )
    can_reach_threshold = f"bar IS NULL OR coalesce(most_unseen, 0) + excess + bonus >= bar - {_SCORE_TOLERANCE}D * (1 + bar)"
    return (
        ordering.attach(with_threshold, unseen_bounds)
        .filter(can_reach_threshold)
        .select("owner", "other", "bonus")
    )


def _score_candidates(
    candidates: DataFrame, members: DataFrame, cooccurrence: ItemCooccurrence
) -> DataFrame:
    """Compute the exact `score` of each candidate against all of the user's channels."""
    channel_pairs = materialize(
        balanced_join(candidates.select("owner", "other"), members, ["owner"]), "terms"
    )
    similarities = (
        cooccurrence.measure(channel_pairs.select("item", "other").distinct())
        .filter("shared > 0")
        .drop("shared")
    )
    matched_pairs = balanced_join(
        channel_pairs, materialize(similarities, "similarities"), ["item", "other"]
    )
    score_components = matched_pairs.selectExpr(
        "owner", "other", "0D AS bonus", "jaccard"
    ).union(candidates.selectExpr("*", "0D"))
    return score_components.groupBy("owner", "other").agg(
        F.expr("round(sum(jaccard) + max(bonus), 12) AS score")
    )


def _get_popular_candidates(members: DataFrame, top_k: int) -> DataFrame:
    """Return the most popular channels per user: `top_k` more than they have joined, so that enough are new to them."""
    channel_sizes = members.groupBy("item").agg(F.expr("-count(*) AS smallness"))
    channel_sizes = materialize(
        channel_sizes.withColumn("chart", F.lit(0)), "channel-sizes"
    )
    ordering = Sequences.fit(channel_sizes, "chart", ["smallness", "item"])
    popularity_ranking = ordering.scan(
        ordering.spread(channel_sizes), running={"place": "1"}
    ).select("place", "item")
    required_ranks = (
        members.groupBy("owner")
        .count()
        .selectExpr("owner", f"explode(sequence(1L, count + {top_k})) AS place")
    )
    return lookup_join(required_ranks, popularity_ranking, ["place"]).selectExpr(
        "owner", "item", f"{_POPULARITY_WEIGHT}D / place AS score"
    )


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five channels per member and flag those that the feed shows they later joined."""
    dataset = Dataset(spark, data_dir)
    recommendations = recommend_channels(dataset.events())
    later_memberships = memberships(dataset.feed()).withColumn(
        "joined_later", F.lit(True)
    )
    labelled = recommendations.join(
        later_memberships, ["user_id", "channel_id"], "left"
    ).fillna(False, "joined_later")
    return labelled.select(*recommendations.columns, "joined_later")
