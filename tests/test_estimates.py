"""Check approximate aggregations against exact brute-force results."""

import math

import pytest

from tests.compare import collect_sorted_rows, query_rows
from waypost.plans.channels.audiences import co_subscriber_reach
from waypost.plans.zones.sketches import (
    zone_distance_quantiles,
    zone_heavy_senders,
    zone_users_approx,
)


@pytest.fixture(params=["awkward_data", "large_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_user_counts_are_within_five_percent(spark, data_dir):
    query = """
        WITH active AS (SELECT * FROM zoned WHERE date IS NOT NULL AND actor IS NOT NULL)
        SELECT zone_id, 'week', week, count(DISTINCT actor) FROM active GROUP BY zone_id, week
        UNION ALL SELECT zone_id, 'month', month, count(DISTINCT actor) FROM active GROUP BY zone_id, month
        UNION ALL SELECT zone_id, 'all', min(date), count(DISTINCT actor) FROM active GROUP BY zone_id
    """
    exact = index_by_key(query_rows(data_dir, query))
    assert index_by_key(
        collect_sorted_rows(zone_users_approx(spark, data_dir))
    ) == pytest.approx(exact, rel=0.05, abs=2)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = dict(
        query_rows(
            data_dir,
            "SELECT zone_id, list(distance ORDER BY distance) FROM zoned GROUP BY zone_id",
        )
    )
    estimates = collect_sorted_rows(zone_distance_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == list(exact)
    for zone_id, event_count, beyond_50km, *quantiles in estimates:
        distances = exact[zone_id]
        assert (event_count, beyond_50km) == (
            len(distances),
            sum(km > 50 for km in distances),
        )
        for probability, km in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * event_count), 1)
            max_rank = min(
                math.ceil((probability + 0.005) * event_count) + 1, event_count
            )
            assert (
                distances[min_rank - 1] - 1e-6 <= km <= distances[max_rank - 1] + 1e-6
            )


def test_heavy_hitters_include_frequent_senders_and_exclude_infrequent_ones(
    spark, data_dir
):
    query = """
        SELECT zone_id, month, user_id, (sum(count(*)) OVER (PARTITION BY zone_id, month))::BIGINT, count(*)
        FROM tracks GROUP BY zone_id, month, user_id
    """
    exact = index_by_key(query_rows(data_dir, query))
    estimates = index_by_key(collect_sorted_rows(zone_heavy_senders(spark, data_dir)))
    assert {
        key for key, message_count in exact.items() if message_count > 0.02 * key[-1]
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.01 * key[-1]
        assert abs(estimate - exact[key]) <= 0.005 * key[-1]


def test_co_subscriber_reach_is_within_error_bounds(spark, data_dir):
    query = """
        SELECT a.user_id, count(DISTINCT channel_id), count(DISTINCT b.user_id) - 1
        FROM memberships AS a JOIN memberships AS b USING (channel_id) GROUP BY a.user_id
    """
    exact = index_by_key(query_rows(data_dir, query))
    estimates = index_by_key(collect_sorted_rows(co_subscriber_reach(spark, data_dir)))
    assert estimates == pytest.approx(exact, rel=0.1, abs=3)
    assert sum(
        estimates[key] == pytest.approx(reach, rel=0.05, abs=2)
        for key, reach in exact.items()
    ) >= 0.95 * len(exact)
