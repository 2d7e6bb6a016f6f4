"""Suggestion reports are exact for dense user clusters, without enumerating all pairs."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, great_circle_km, collect_sorted_rows
from tests.tables import make_events_df, join, message, make_zone_map
from waypost.operators import grid, proximity
from waypost.operators.joins import balanced_join
from waypost.plans.friends.nearby import find_repeated_encounters
from waypost.plans.friends.suggestions import (
    backtest_suggestions,
    build_candidate_funnel,
    rank_suggestions,
)


def make_dense_positions(num_users, lon, spread_degrees):
    rng = random.Random(num_users)
    return {
        user: (
            rng.uniform(0, spread_degrees),
            lon + rng.uniform(-spread_degrees, spread_degrees),
        )
        for user in range(num_users)
    }


def make_user_events_df(spark, positions, get_channels, contact_pairs=()):
    rows = [message(user, user, 2, position) for user, position in positions.items()]
    rows += [
        join(user, channel) for user in positions for channel in get_channels(user)
    ]
    return make_events_df(
        spark,
        rows
        + [
            message(None, sender, 1, to=recipient)
            for sender, recipient in contact_pairs
        ],
    )


def test_dense_cluster_on_zone_border_matches_brute_force(spark):
    # The Alba/Brae border is at 15 degrees east. User 0 has messaged nearly everyone, and 30 users share one position.
    positions = make_dense_positions(260, 15.0, 0.007) | dict.fromkeys(
        range(300, 330), (0.003, 15.001)
    )
    contact_pairs = {(0, other) for other in positions if other % 100 != 7}
    future_contact_pairs = {(0, 7), (1, 2), (0, 1), (20, 40)}

    def get_channels(user):
        return {1} | {divisor for divisor in (20, 40) if user % divisor == 0}

    candidates = defaultdict(list)
    suggested = Counter()
    converted = Counter()
    for pair in itertools.combinations(positions, 2):
        km, shared_count = great_circle_km(*map(positions.get, pair)), len(
            get_channels(pair[0]) & get_channels(pair[1])
        )
        if km <= 1 and pair not in contact_pairs:
            for user, other in (pair, pair[::-1]):
                candidates[user].append((-shared_count, round(1000 * km), other, km))
            group_key = ("1" if positions[pair[0]][1] <= 15 else "2", shared_count)
            suggested[group_key] += 1
            converted[group_key] += pair in future_contact_pairs

    events = make_user_events_df(spark, positions, get_channels, contact_pairs)
    top_candidates = [
        (user, rank, *row)
        for user, rows in candidates.items()
        for rank, row in enumerate(sorted(rows)[:5], 1)
    ]
    expected = [
        (user, rank, other, -shared_count, km)
        for user, rank, shared_count, _, other, km in top_candidates
    ]
    assert_same_rows(collect_sorted_rows(rank_suggestions(events)), expected)

    future_events = make_events_df(
        spark, [message(None, b, to=a) for a, b in future_contact_pairs]
    )
    expected = [
        (
            *group_key,
            pair_count,
            converted[group_key],
            converted[group_key] / pair_count,
        )
        for group_key, pair_count in suggested.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            backtest_suggestions(events, future_events, make_zone_map(spark))
        ),
        expected,
    )


@pytest.fixture
def joined(monkeypatch):
    """Record the output row count of each spatial join before filtering."""
    row_counts = []

    def counting_join(*args):
        result = balanced_join(*args)
        row_counts.append(result.count())
        return result

    for module in (grid, proximity):
        monkeypatch.setattr(
            module, "balanced_join", counting_join
        )  # Must match the module's name for balanced_join.
    return row_counts


def test_high_activity_users_are_not_joined_to_themselves(spark, joined):
    rows = [
        message(
            None, user, at=(0.001, 10 + step / 1e6), datetime=f"2024-01-0{day} 10:00:00"
        )
        for user, step, day in itertools.product(range(20), range(40), (1, 2))
    ]
    encounters = find_repeated_encounters(make_events_df(spark, rows))
    assert sorted(collect_sorted_rows(encounters)) == [
        (*pair, 2, 2, 0.0, False) for pair in itertools.combinations(range(20), 2)
    ]
    assert joined == [2 * 190 * 40 * 40]


@pytest.mark.parametrize("report", ["ranking", "backtest", "funnel"])
def test_dense_cluster_with_two_million_pairs_avoids_join_explosion(
    spark, joined, report
):
    events = make_user_events_df(
        spark, make_dense_positions(2_000, 10.0, 0.002), lambda _: [1]
    )
    if report == "ranking":
        assert rank_suggestions(events).count() == 5 * 2_000
    elif report == "backtest":
        assert (
            backtest_suggestions(events, events, make_zone_map(spark))
            .first()
            .suggested_pairs
            == 1_999_000
        )
    else:
        assert collect_sorted_rows(
            build_candidate_funnel(events).drop("user_id").distinct()
        ) == [(1_999, 1_999, 1_999)]
    assert joined and sum(joined) < 10 * 2_000
