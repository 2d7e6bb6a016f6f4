"""Test queries on small event histories against results computed by hand from each query's rules."""

import datetime as dt
import math

import pytest

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import (
    ALBA,
    BRAE,
    CORA,
    NULL_POSITION,
    day,
    event,
    message,
    write_dataset,
)
from waypost.queries import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events, **tables):
        return collect_sorted_rows(
            QUERIES[name](spark, write_dataset(tmp_path, geo_events=events, **tables))
        )

    return run_query


def make_user_messages(**histories):
    """Build messages from user histories such as u1=[(day, position), ...], assigning IDs in list order."""
    return [
        message(100 * int(name[1:]) + index, int(name[1:]), day_number, position)
        for name, history in histories.items()
        for index, (day_number, position) in enumerate(history)
    ]


def test_round_trips_start_and_end_in_the_zone_with_most_days(run):
    # User 1 is active in Alba on four days. The first stay in Cora and the last in Brae are not part of any trip.
    history = [
        (1, CORA),
        (2, ALBA),
        (3, ALBA),
        (4, BRAE),
        (5, CORA),
        (8, ALBA),
        (9, BRAE),
        (9, ALBA),
        (12, BRAE),
    ]
    assert run(
        "round_trips", make_user_messages(u1=history, u2=[(1, ALBA), (2, BRAE)])
    ) == [
        (1, 1, "1", day(4), day(8), ["2", "3"]),
        (1, 2, "1", day(9), day(9), ["2"]),
    ]


def test_frequent_routes_count_overlaps_and_require_two_users_in_same_direction(run):
    def make_history(*positions):
        return list(enumerate(positions, start=1))

    events = make_user_messages(
        u1=make_history(ALBA, BRAE, ALBA, BRAE, ALBA),
        u2=make_history(ALBA, ALBA, BRAE, ALBA, CORA),
        u3=make_history(CORA, ALBA, BRAE),
    )
    assert run("frequent_routes", events) == [("1>2>1", 3, 2, 3)]


def test_relocations_ignore_short_stays_between_long_stays(run):
    events = make_user_messages(
        u1=[(1, ALBA), (29, BRAE), (32, CORA), (62, CORA)],
        u2=[(1, ALBA), (28, BRAE), (90, BRAE)],
        u3=[(1, ALBA), (40, BRAE), (42, ALBA), (90, ALBA)],
    )
    assert run("relocations", events) == [(1, day(32), "1", "3", 28, 30)]


def test_commuter_flows_use_local_hours_and_weekdays(run):
    # Alba uses UTC and Brae uses UTC+9. Cora has no time zone. 6 January 2024 is a Saturday.
    checkins = {
        1: [(ALBA, "01 20:00:00"), (BRAE, "02 00:00:00")],
        2: [(ALBA, "02 05:59:59"), (ALBA, "02 16:59:59")],
        3: [
            (ALBA, "01 23:00:00"),
            (ALBA, "02 10:00:00"),
            (BRAE, "03 01:00:00"),
            (BRAE, "03 02:00:00"),
        ],
        4: [(ALBA, "01 23:00:00"), (ALBA, "06 10:00:00"), (CORA, "02 10:00:00")],
        5: [(BRAE, "01 11:00:00"), (ALBA, "02 09:00:00")],
    }
    events = [
        event("checkin", at=pos, user=u, datetime=f"2024-01-{time}")
        for u in checkins
        for pos, time in checkins[u]
    ]
    actual = run(
        "commuter_flows", events, city_timezones=[("1", "UTC"), ("2", "Asia/Tokyo")]
    )
    assert_same_rows(
        actual, [("1", "1", 2, 2 / 3), ("1", "2", 1, 1 / 3), ("2", "1", 1, 1.0)]
    )


def test_retention_tracks_cohorts_across_zones(run):
    events = make_user_messages(
        u1=[(1, ALBA), (8, ALBA), (22, BRAE)],
        u2=[(7, ALBA), (14, BRAE)],
        u3=[(8, ALBA)],
    )
    assert run("zone_retention", events) == [
        ("1", day(1), 0, 2, 2, 2, 1.0),
        ("1", day(1), 1, 2, 2, 1, 1.0),
        ("1", day(1), 3, 2, 1, 0, 0.5),
        ("1", day(8), 0, 1, 1, 1, 1.0),
    ]


def test_visitors_are_classified_by_latest_stay_of_at_least_one_day(run):
    # The home zones of users 1 to 3 are Alba, Cora and Brae. User 4 has none.
    events = make_user_messages(
        u1=[(1, ALBA), (5, BRAE)],
        u2=[(1, CORA), (6, BRAE)],
        u3=[(2, BRAE), (40, BRAE)],
        u4=[(3, BRAE)],
    )
    assert run("zone_visitors", events) == [
        ("1", day(1), 1, 0, 0, None),
        ("2", day(1), 1, 2, 1, "1"),
        ("2", day(32), 1, 0, 0, None),
        ("3", day(1), 1, 0, 0, None),
    ]


def test_time_zone_areas_include_boundary_and_resolve_overlaps_by_lowest_id(run):
    def make_polygon(*vertices):
        return [{"lat": lat, "lon": lon} for lat, lon in vertices]

    areas = [
        (
            2,
            "Europe/Berlin",
            make_polygon((0, 0), (0, 10), (4, 10), (4, 4), (10, 4), (10, 0)),
        ),
        (1, "Asia/Kolkata", make_polygon((1, 1), (1, 2), (2, 2), (2, 1))),
    ]
    positions = [(3.0, 8.0), (4.0, 7.0), (7.0, 7.0), (1.5, 1.5), NULL_POSITION]
    events = [
        message(n, 9, at=pos, datetime=f"2024-0{1 + 6 * (n % 2)}-01 12:00:00")
        for n, pos in enumerate(positions)
    ]
    assert [
        (row[0], *row[4:])
        for row in run("event_timezones", events, timezone_areas=areas)
    ] == [
        (0, 2, "Europe/Berlin", dt.datetime(2024, 1, 1, 13)),
        (1, 2, "Europe/Berlin", dt.datetime(2024, 7, 1, 14)),
        (2, None, None, None),
        (3, 1, "Asia/Kolkata", dt.datetime(2024, 7, 1, 17, 30)),
    ]


def test_hotspot_includes_border_points_without_expanding_from_them(run):
    metres_north = {5: 0, 6: 0, 7: 0, 4: 400, 2: 850, 1: 1_300}
    events = [
        message(user, user, at=(math.degrees(m / 6_371_000), 10.0))
        for user, m in metres_north.items()
    ]
    core_rows = [(user, "core", 4, 5) for user in (4, 5, 6, 7)]
    assert run("user_hotspots", events) == [
        (1, "noise", None, None),
        (2, "border", 4, 5),
        *core_rows,
    ]


def test_two_cliques_with_a_bridge_are_two_communities(run):
    # After one iteration, user 5 has label 4 and the rest of its clique has label 5; the majority label then wins.
    contacts = [
        (a, b)
        for first in (1, 5)
        for a in range(first, first + 4)
        for b in range(first, a)
    ] + [(4, 5)]
    events = [
        message(None, a, to=b) for pair in contacts for a, b in (pair, pair[::-1])
    ] + [message(None, 9, to=1)]
    assert run("contact_communities", events) == [
        (user, 1 if user < 5 else 5, 4, 3) for user in range(1, 9)
    ]


def test_zone_labels_propagate_iteratively_by_majority_vote(run):
    events = make_user_messages(u1=[(1, ALBA)], u2=[(1, BRAE)], u3=[(1, BRAE)])
    contacts = [(4, 1), (4, 2), (4, 3), (5, 1), (5, 2), (6, 4), (7, 8)]
    events += [
        message(None, sender, at=NULL_POSITION, to=recipient)
        for sender, recipient in contacts
    ]
    assert run("infer_zone_from_contacts", events) == [
        (1, "1", 0, 0),
        (2, "2", 0, 0),
        (3, "2", 0, 0),
        (4, "2", 1, 2),
        (5, "1", 1, 1),
        (6, "2", 2, 1),
        (7, None, None, None),
        (8, None, None, None),
    ]
