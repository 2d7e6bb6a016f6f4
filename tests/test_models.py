"""Test that models return valid output on edge-case data and outperform simple baselines on held-out events."""

import bisect
import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from tests.compare import (
    assert_same_rows,
    great_circle_km,
    collect_sorted_rows,
    query_rows,
)
from tests.tables import (
    ALBA,
    BRAE,
    CORA,
    day,
    make_events_df,
    make_df,
    join,
    message,
    make_zone_map,
)
from waypost.dataset import Dataset
from waypost.operators.sets import ItemCooccurrence
from waypost.operators.zone_map import ZoneMap
from waypost.plans.models.channels import channel_recommendations, recommend_channels
from waypost.plans.models.forecast import forecast_daily_users, zone_activity_forecast
from waypost.plans.models.friend_links import friend_link_model, build_training_examples
from waypost.plans.models.next_zone import next_zone_model
from waypost.plans.models.segments import mobility_segments, segment_users_by_mobility
from waypost.plans.models.zone_centres import (
    learned_zone_centres,
    write_learned_centres,
)
from waypost.sources.places import read_places


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_channels_by_user(data_dir, table):
    query = f'SELECT DISTINCT "user", channel_id FROM {table} WHERE "user" IS NOT NULL AND channel_id IS NOT NULL'
    return group_by_key(query_rows(data_dir, query))


def test_recommends_up_to_five_unjoined_channels_per_user(spark, awkward_data):
    joined = get_channels_by_user(awkward_data, "stored")
    joined_later = get_channels_by_user(awkward_data, "feed")
    channels = set(itertools.chain(*joined.values()))
    actual = channel_recommendations(spark, awkward_data).orderBy("rank").collect()
    recommendations = group_by_key((row.user_id, row) for row in actual)
    assert set(recommendations) <= set(joined)
    for user, user_channels in joined.items():
        rows, unjoined = recommendations[user], channels - set(user_channels)
        assert [row.rank for row in rows] == list(range(1, min(5, len(unjoined)) + 1))
        assert len({row.channel_id for row in rows} & unjoined) == len(rows)
        assert all(
            higher.score >= lower.score for higher, lower in itertools.pairwise(rows)
        )
        assert all(
            row.joined_later == (row.channel_id in joined_later[user]) for row in rows
        )


def test_channel_with_highest_total_similarity_ranks_first(spark):
    # User 0 is in channels 1 to 4. Each ranks 20 channels above 99 by similarity, but only 99 is similar to all four.
    rows = [join(0, channel) for channel in range(1, 5)]
    for channel, offset in itertools.product(range(1, 5), range(21)):
        user = 100 * channel + offset
        rows += [join(user, channel), join(user, user if offset else 99)]
    top_row = (
        recommend_channels(make_events_df(spark, rows))
        .filter("user_id = 0 AND rank = 1")
        .first()
    )
    assert (top_row.channel_id, top_row.score) == (99, pytest.approx(4 / 25, abs=1e-5))


def test_recommendations_are_independent_of_first_depth(spark, awkward_data):
    events_df = Dataset(spark, awkward_data).events()
    assert_same_rows(
        *(
            collect_sorted_rows(recommend_channels(events_df, first_depth=depth))
            for depth in (2, 100_000)
        )
    )


def test_pruned_candidates_are_not_scored(spark, monkeypatch):
    # User 0 is in ten channels with twelve neighbours each. Only channels 100 to 104 are similar to all ten.
    rows = [join(0, channel) for channel in range(1, 11)]
    for channel, offset in itertools.product(range(1, 11), range(12)):
        user = 1_000 * channel + offset
        rows += [join(user, channel), join(user, 100 + offset if offset < 5 else user)]
    scored_pairs = []
    original_measure = ItemCooccurrence.measure

    def measure_spy(cooccurrence, pairs_df):
        scored_pairs.extend(pairs_df.collect())
        return original_measure(cooccurrence, pairs_df)

    monkeypatch.setattr(ItemCooccurrence, "measure", measure_spy)
    result_df = recommend_channels(make_events_df(spark, rows)).filter("user_id = 0")
    assert collect_sorted_rows(result_df.select("rank", "channel_id")) == [
        (rank, 99 + rank) for rank in range(1, 6)
    ]
    assert scored_pairs and not [
        pair
        for pair in scored_pairs
        if pair.item <= 10 and pair.other // 1_000 > pair.item
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_recommendations_match_brute_force(spark):
    rng = random.Random(5)
    joined = {
        user: rng.sample(range(30), rng.randint(1, 6) if user else 20)
        for user in range(60)
    }
    members = {
        channel: {user for user in joined if channel in joined[user]}
        for channel in range(30)
    }
    by_popularity = sorted(
        members, key=lambda channel: (-len(members[channel]), channel)
    )

    def compute_score(channels, other):
        similarity = sum(
            len(members[c] & members[other]) / len(members[c] | members[other])
            for c in channels
        )
        popularity_rank = by_popularity.index(other) + 1
        return round(
            similarity
            + (1e-6 / popularity_rank if popularity_rank <= len(channels) + 5 else 0),
            12,
        )

    expected = []
    for user, channels in joined.items():
        top = sorted(
            (-compute_score(channels, other), other)
            for other in members
            if other not in channels
        )[:5]
        expected += [
            (user, rank, other, pytest.approx(-neg_score, abs=1e-11))
            for rank, (neg_score, other) in enumerate(top, 1)
        ]
    events_df = make_events_df(
        spark,
        [
            join(user, channel)
            for user, channels in joined.items()
            for channel in channels
        ],
    )
    assert (
        sorted(map(tuple, recommend_channels(events_df, first_depth=4).collect()))
        == expected
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    joined = get_channels_by_user(large_data, "stored")
    joined_later = get_channels_by_user(large_data, "feed")
    member_counts = Counter(itertools.chain(*joined.values()))
    by_popularity = sorted(
        member_counts, key=lambda channel: (-member_counts[channel], channel)
    )
    baseline_hits = sum(
        channel in joined_later[user]
        for user, user_channels in joined.items()
        for channel in itertools.islice(
            (channel for channel in by_popularity if channel not in user_channels), 5
        )
    )
    assert (
        channel_recommendations(spark, large_data).filter("joined_later").count()
        >= 1.5 * baseline_hits
        > 0
    )


def test_friend_link_model_returns_probability_for_each_suggested_pair(
    spark, awkward_data
):
    query = """
        SELECT user_left, user_right, EXISTS (
            SELECT * FROM feed WHERE event_type = 'message' AND message_from <> message_to
            AND least(message_from, message_to) = user_left AND greatest(message_from, message_to) = user_right)
        FROM suggestions WHERE user_left < user_right
    """
    scored_pairs = collect_sorted_rows(friend_link_model(spark, awkward_data))
    assert [
        (left, right, label) for left, right, _, label in scored_pairs
    ] == query_rows(awkward_data, query)
    assert all(0 <= score <= 1 for _, _, score, _ in scored_pairs)


def test_friend_link_model_auc_exceeds_threshold(spark, large_data):
    scores = group_by_key(
        (row.wrote_later, row.score)
        for row in friend_link_model(spark, large_data).collect()
    )
    negatives = sorted(scores[False])
    ranks = [
        (bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score))
        / 2
        for score in scores[True]
    ]
    assert statistics.mean(ranks) / len(negatives) > 0.6


def test_training_features_do_not_leak_events_after_cutoff(spark):
    history = [message(1, 1, 1), message(2, 2, 2), join(1, 9), join(2, 9)]
    future = [
        message(3, 1, 8, BRAE, to=2),
        message(4, 3, 8, to=1),
        message(5, 3, 8, to=2),
    ]
    future += [join(1, 8, 8), join(2, 8, 8)]
    (before,) = collect_sorted_rows(
        build_training_examples(make_events_df(spark, history), day(5))
    )
    (after,) = collect_sorted_rows(
        build_training_examples(make_events_df(spark, history + future), day(5))
    )
    assert before[:-1] == after[:-1]
    assert (before[-1], after[-1]) == (False, True)


def test_next_zone_model_predicts_three_other_zones_per_sender(spark, awkward_data):
    query = """
        SELECT user_id, current_zone, (
            SELECT first(zone_id ORDER BY date, message_id NULLS FIRST, zone_id) FROM zoned_feed
            WHERE event_type = 'message' AND message_from = user_id AND date > '2024-04-21' AND zone_id <> current_zone)
        FROM (SELECT user_id, arg_max(zone_id, place) AS current_zone FROM tracks GROUP BY user_id)
    """
    zones = {zone for (zone,) in query_rows(awkward_data, "SELECT id FROM cities")}
    actual = collect_sorted_rows(next_zone_model(spark, awkward_data))
    assert [
        (user, current, next_zone) for user, current, _, next_zone in actual
    ] == query_rows(awkward_data, query)
    assert all(
        len(predicted) == len(set(predicted) & zones - {current}) == 3
        for _, current, predicted, _ in actual
    )


def test_next_zone_model_outperforms_popularity_baseline(spark, large_data):
    entry_counts = dict(
        query_rows(
            large_data, "SELECT zone_id, count(from_zone) FROM stays GROUP BY zone_id"
        )
    )
    top_zones = sorted(entry_counts, key=lambda zone: (-entry_counts[zone], zone))
    rows = next_zone_model(spark, large_data).filter("next_zone IS NOT NULL").collect()
    baseline_hits = sum(
        row.next_zone in [zone for zone in top_zones if zone != row.current_zone][:3]
        for row in rows
    )
    assert (
        sum(row.next_zone in row.predicted_zones for row in rows)
        >= 1.2 * baseline_hits
        > 0
    )


def count_daily_users(data_dir, table):
    query = f"SELECT zone_id, date, count(DISTINCT actor) FROM {table} WHERE actor IS NOT NULL GROUP BY zone_id, date"
    return Counter(
        {
            (zone, date): user_count
            for zone, date, user_count in query_rows(data_dir, query)
            if date
        }
    )


def test_forecast_covers_two_weeks_per_active_zone(spark, awkward_data):
    zones = {zone for zone, _ in count_daily_users(awkward_data, "zoned")}
    actual = count_daily_users(awkward_data, "zoned_feed")
    rows = collect_sorted_rows(zone_activity_forecast(spark, awkward_data))
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(zones, map(day, range(113, 127)))
    )
    assert all(
        0 <= forecast < math.inf and user_count == actual[zone, date]
        for zone, date, forecast, user_count in rows
    )


def test_forecast_reproduces_weekly_seasonality(spark):
    rows = [
        message(None, user, d)
        for d in range(1, 36)
        for user in range(2 if day(d).weekday() < 5 else 6)
    ]
    forecast_df = forecast_daily_users(
        make_events_df(spark, rows), make_zone_map(spark), day(28), days=7
    ).orderBy("date")
    assert [row.forecast for row in forecast_df.collect()] == pytest.approx(
        [2, 2, 2, 2, 2, 6, 6], rel=0.05
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data):
    history = count_daily_users(large_data, "zoned")
    forecasts = zone_activity_forecast(spark, large_data).collect()
    last_week = [dt.date(2024, 4, 15 + weekday) for weekday in range(7)]
    baseline_error = sum(
        abs(history[row.zone_id, last_week[row.date.weekday()]] - row.actual)
        for row in forecasts
    )
    assert sum(abs(row.forecast - row.actual) for row in forecasts) < baseline_error


def squared_km(points, centre):
    return sum(great_circle_km(point, centre) ** 2 for point in points)


def assign_to_centres(data_dir, centres):
    """Group the positions within 300 km of a city by their nearest centre."""
    points = query_rows(
        data_dir, "SELECT lat, lon FROM zoned_positions WHERE distance <= 300"
    )
    return group_by_key(
        (min(centres, key=lambda centre: great_circle_km(point, centre)), point)
        for point in points
    )


def test_learned_centres_report_cluster_stats_and_load_as_places(
    spark, awkward_data, tmp_path
):
    dataset = Dataset(spark, awkward_data)
    centres = (
        write_learned_centres(dataset.events(), dataset.zones(), str(tmp_path))
        .orderBy("centre_id")
        .collect()
    )
    clusters = assign_to_centres(awkward_data, [(row.lat, row.lon) for row in centres])
    assert [row.centre_id for row in centres] == list(
        range(1, len(clusters) + 1)
    ) and len(centres) <= 48
    for _, lat, lon, user_count, sse in centres:
        assert user_count == len(clusters[lat, lon])
        assert sse == pytest.approx(
            squared_km(clusters[lat, lon], (lat, lon)), abs=1e-6
        )
    assert set(
        collect_sorted_rows(read_places(spark, str(tmp_path)).select("lat", "lon"))
    ) == set(clusters)


def test_learned_centres_outperform_city_baseline_and_converge(spark, large_data):
    centres = learned_zone_centres(spark, large_data).collect()
    sse = sum(row.squared_km for row in centres)
    ((baseline_sse,),) = query_rows(
        large_data,
        "SELECT sum(distance ^ 2) FROM zoned_positions WHERE distance <= 300",
    )
    clusters = assign_to_centres(
        large_data, [(row.lat, row.lon) for row in centres]
    ).values()
    assert sse <= 0.8 * baseline_sse
    assert (
        sum(
            squared_km(points, tuple(map(statistics.mean, zip(*points))))
            for points in clusters
        )
        >= 0.98 * sse
    )


def test_classifies_each_mobility_segment(spark):
    suburb = (0.0, 10.4)
    tracks = {
        "settled": [(d, ALBA) for d in range(1, 60)],
        "passing": [(1, ALBA), (3, BRAE)],
        "commuting": [
            (d, position) for d in range(1, 30) for position in (ALBA, suburb, ALBA)
        ],
        "travelling": [
            (1, ALBA),
            (20, BRAE),
            (22, ALBA),
            (40, CORA),
            (43, ALBA),
            (60, ALBA),
        ],
        "relocating": [(1, ALBA), (40, CORA), (90, CORA)],
        "erratic": [
            (d, position) for d in range(1, 10) for position in (ALBA, BRAE, CORA)
        ],
    }
    rows = [
        message(n, user, *point)
        for user, track in enumerate(tracks.values())
        for n, point in enumerate(track)
    ]
    places = [
        (str(n), *position) for n, position in enumerate((ALBA, BRAE, CORA, suburb))
    ]
    zones = ZoneMap(make_df(spark, places, "id string, lat double, lon double"))
    result_df = segment_users_by_mobility(make_events_df(spark, rows), zones)
    assert [row.segment for row in result_df.orderBy("user_id").collect()] == list(
        tracks
    )


def test_mobility_metrics_match_reference_query(spark, awkward_data):
    result_df = (
        mobility_segments(spark, awkward_data)
        .dropna()
        .select("user_id", "tracked_days", "zones_visited")
    )
    query = "SELECT user_id, max(date) - min(date), count(DISTINCT zone_id) FROM tracks GROUP BY user_id"
    assert collect_sorted_rows(result_df) == query_rows(awkward_data, query)
