"""Tests for the user, zone and friend marts and their jobs, using histories small enough to verify by hand."""

import datetime as dt
import itertools
import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.tables import (
    ALBA,
    BRAE,
    CORA,
    NULL_POSITION,
    day,
    event,
    make_events_df,
    make_df,
    join,
    message,
    make_nested_events_df,
    make_zone_map,
    write_dataset,
)
from waypost.dataset import Dataset
from waypost.operators.sequences import Sequences
from waypost.plans.marts.audit import (
    audit_friend_mart,
    audit_user_mart,
    audit_zone_mart,
    mart_audit,
)
from waypost.plans.marts.friends import build_friend_mart
from waypost.plans.marts.refresh import (
    MARTS,
    publish_mart_files,
    refresh,
    refresh_marts,
)
from waypost.plans.marts.users import (
    act_city,
    build_user_mart,
    home_city,
    deduplicate_messages,
    user_profiles,
    write_user_mart,
)
from waypost.plans.marts.zones import build_all_events_zone_mart, build_zone_mart
from waypost.sources.events import SchemaMismatch

# Each case pairs a sender's ordered (day, position) history with the expected (act_city, home_city, travel_array).
HISTORIES = {
    "one day only": ([(1, ALBA), (1, ALBA)], ("Alba", None, None)),
    "never moves": ([(1, BRAE), (5, BRAE)], ("Brae", "Brae", None)),
    "the latest home wins": (
        [(1, ALBA), (9, BRAE), (10, BRAE)],
        ("Brae", "Brae", ["Brae"]),
    ),
    "just arrived": ([(1, ALBA), (9, BRAE)], ("Brae", "Alba", ["Brae"])),
    "same-day return": (
        [(1, ALBA), (1, BRAE), (1, ALBA), (2, CORA)],
        ("Cora", "Brae", ["Brae", "Alba", "Cora"]),
    ),
    "a quiet day between two with moves": (
        [(1, ALBA), (1, BRAE), (1, ALBA), (2, ALBA), (3, ALBA), (3, CORA)],
        ("Cora", "Alba", ["Brae", "Alba", "Cora"]),
    ),
    "unlocated last": ([(1, CORA), (3, NULL_POSITION)], ("Alba", "Cora", ["Alba"])),
    "undated start": ([(None, BRAE), (1, BRAE), (4, BRAE)], ("Brae", None, None)),
}


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        message(100 * user + step, user, day_number, position)
        for user, (history, _) in enumerate(HISTORIES.values())
        for step, (day_number, position) in enumerate(history)
    ]
    mart = build_user_mart(make_events_df(spark, rows), make_zone_map(spark)).orderBy(
        "user_id"
    )
    return dict(zip(HISTORIES, mart.collect(), strict=True))


@pytest.mark.parametrize("case", HISTORIES)
def test_user_profile_city_and_travel_columns(profiles, case):
    profile, (_, expected) = profiles[case], HISTORIES[case]
    assert (profile.act_city, profile.home_city, profile.travel_array) == expected
    assert profile.travel_count == (profile.travel_array and len(profile.travel_array))


@pytest.fixture(scope="module")
def all_short_histories(tmp_path_factory):
    """Write a dataset with one sender per five-message history over three cities and three dates or a null date."""
    date_sequences = itertools.combinations_with_replacement([None, 1, 2, 3], 5)
    histories = itertools.product(
        date_sequences, itertools.product([ALBA, BRAE, CORA], repeat=5)
    )
    rows = [
        message(10 * user + step, user, day_number, position)
        for user, (dates, positions) in enumerate(histories)
        for step, (day_number, position) in enumerate(zip(dates, positions))
    ]
    return write_dataset(tmp_path_factory.mktemp("histories"), geo_events=rows)


@pytest.mark.parametrize("cut_before", [(), (2,), (1, 3), (4,)])
def test_user_profiles_match_definition_regardless_of_split_points(
    spark, all_short_histories, cut_before
):
    dataset = Dataset(spark, all_short_histories)
    deduplicated = deduplicate_messages(dataset.events(), dataset.zones())
    sequences = Sequences("user_id", ("date", "message_id"))
    if cut_before:
        boundaries_by_user = deduplicated.filter(
            (deduplicated.message_id % 10).isin(*cut_before)
        ).groupBy("user_id")
        split_points = boundaries_by_user.agg(
            F.sort_array(F.collect_list(F.struct(*sequences.order))).alias("cuts")
        )
        senders = tuple(range(split_points.count()))
        sequences = replace(
            sequences, cuts=split_points, hot_keys=senders, most_cuts=len(cut_before)
        )
    assert_matches_definition(
        user_profiles(deduplicated, sequences), "user_mart", all_short_histories
    )


@pytest.mark.parametrize("query", [act_city, home_city])
def test_city_queries_match_definition_on_all_short_histories(
    spark, all_short_histories, query
):
    assert_matches_definition(
        query(spark, all_short_histories), query.__name__, all_short_histories
    )


def test_travel_array_is_complete_when_every_message_changes_city(spark):
    template = make_events_df(spark, [message(0, 1)]).drop("message_id", "lon")
    events = template.selectExpr("*", "explode(sequence(0L, 150000L)) AS message_id")
    mart = build_user_mart(
        events.selectExpr("*", "10D + 10 * (message_id % 3) AS lon"),
        make_zone_map(spark),
    )
    assert mart.first().travel_array == ["Brae", "Cora", "Alba"] * 50_000


def test_last_activity_uses_device_timestamp(spark):
    # "soon" is a deliberately malformed timestamp.
    rows = [
        message(1, 1, 1, BRAE, datetime="2024-05-01 10:00:00"),
        message(2, 1, 2, CORA, datetime="2024-01-02 10:00:00"),
        message(3, 2, 1, CORA, datetime="soon"),
        message(4, 3, 1, CORA),
    ]
    mart = build_user_mart(
        make_events_df(spark, rows), make_zone_map(spark), timezone_prefix="Isles/"
    )
    assert collect_sorted_rows(mart.select("user_id", "time", "timezone")) == [
        (1, dt.datetime(2024, 5, 1, 10), "Isles/Brae"),
        (2, None, "Isles/Cora"),
        (3, None, None),
    ]


def test_week_spanning_month_boundary_has_same_totals_in_both_months(spark):
    rows = [message(1, 1, 2), message(2, 1, 31), message(3, 1, 32), message(4, 2, 33)]
    mart = build_zone_mart(make_events_df(spark, rows), make_zone_map(spark))
    assert collect_sorted_rows(
        mart.select(
            "month", "week", "week_message", "month_message", "week_user", "month_user"
        )
    ) == [
        (day(1), day(1), 1, 2, None, None),
        (day(1), day(29), 3, 2, None, None),
        (day(32), day(29), 3, 2, 2, 2),
    ]


def test_null_id_events_are_deduplicated_only_in_default_zone_mart(spark):
    events = make_events_df(spark, [join(user, 5) for user in (1, 2, 3)])
    zones = make_zone_map(spark)
    assert build_zone_mart(events, zones).first().week_subscription == 1
    assert build_all_events_zone_mart(events, zones).first().week_subscription == 3


def offset_north(position, km):
    return position[0] + math.degrees(km / 6371), position[1]


def test_friend_mart_pairs_and_duplicate_counts(spark):
    positions = {
        1: ALBA,
        2: ALBA,
        3: BRAE,
        4: BRAE,
        5: CORA,
        6: offset_north(CORA, 0.99999),
        7: offset_north(CORA, -1.00001),
    }
    positions |= {8: (5.0, 179.999), 9: (5.0, -179.999), 10: ALBA}
    rows = [
        message(user, user, 1, position) for user, position in positions.items()
    ] + [join(user, 50) for user in positions]
    rows += [
        join(1, 50),
        join(1, 51),
        join(2, 51),
        message(20, 3, 1, BRAE, to=4),
        message(21, 10, 2, NULL_POSITION),
    ]
    events = make_events_df(spark, rows)
    zones = make_zone_map(spark)
    as_of = dt.datetime(2024, 6, 1, tzinfo=dt.UTC)

    mart = collect_sorted_rows(build_friend_mart(events, zones, as_of))
    assert Counter(row[:2] for row in mart) == {
        (1, 2): 3,
        (2, 1): 3,
        (5, 6): 1,
        (6, 5): 1,
        (8, 9): 1,
        (9, 8): 1,
    }
    assert mart[0] == (1, 2, dt.datetime(2024, 6, 1), "Alba")
    assert collect_sorted_rows(
        build_friend_mart(events, zones, as_of, unique_pairs=True)
    ) == sorted(set(mart))


@pytest.fixture
def lake(spark, tmp_path):
    """Write events partitioned by type and a synthetic city CSV with two malformed lines."""
    rows = [
        message(1, 1, 1, BRAE),
        message(2, 2, 1, BRAE),
        join(1, 9),
        join(2, 9),
        event(None),
        event("MESSAGE"),
    ]
    make_nested_events_df(spark, rows).write.parquet(
        str(tmp_path / "events"), partitionBy="event_type"
    )
    cities_csv = (
        b"id;city;lat;lng\r0;Bad;x,1;20\r00;Short\r1;Alba;0,0;10,0\r2;Brae;0,0;20,0\r\n"
    )
    (tmp_path / "cities.csv").write_bytes(cities_csv)
    return (
        str(tmp_path / "events"),
        str(tmp_path / "cities.csv"),
        str(tmp_path / "marts"),
    )


def test_job_reads_lake_layout_and_overwrites_output(spark, lake):
    spark.range(5).write.parquet(lake[-1])
    assert collect_sorted_rows(
        write_user_mart(spark, *lake).select("user_id", "act_city")
    ) == [(1, "Brae"), (2, "Brae")]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_schema_mismatch_preserves_existing_mart(spark, lake, tmp_path, mart):
    events_path, cities_path, output_path = lake
    spark.range(5).write.parquet(output_path)
    (tmp_path / "commas.csv").write_text("id,city,lat,lng\n1,Alba,0.0,10.0\n")
    for input_paths in (
        (events_path, str(tmp_path / "commas.csv")),
        (output_path, cities_path),
        (events_path, output_path),
    ):
        with pytest.raises(SchemaMismatch):
            mart.write(spark, *input_paths, output_path)
    assert spark.read.parquet(output_path).count() == 5


def test_empty_event_directory_produces_empty_mart(spark, lake, tmp_path):
    (tmp_path / "nothing").mkdir()
    assert write_user_mart(
        spark, str(tmp_path / "nothing"), *lake[1:], file_count=4
    ).isEmpty()


def test_published_marts_have_configured_file_count_and_balanced_rows(
    spark, medium_data
):
    manifest = publish_mart_files(spark, medium_data).collect()
    for mart in MARTS:
        mart_files = sorted(row[1:] for row in manifest if row.mart == mart.name)
        file_numbers, row_counts, file_sizes, totals = zip(*mart_files)
        assert (
            file_numbers == tuple(range(1, mart.file_count + 1)) and min(file_sizes) > 0
        )
        assert (
            set(totals) == {sum(row_counts)} and max(row_counts) - min(row_counts) <= 1
        )


def test_refresh_reports_zero_counts_for_empty_input(spark, empty_data):
    assert collect_sorted_rows(refresh_marts(spark, empty_data)) == [
        ("friends", 3, 0, 0),
        ("users", 1, 0, 0),
        ("zones", 2, 0, 0),
    ]


def make_spy_marts(written, failing=None):
    """Return marts whose writers append their name to `written`. The one named by `failing` raises instead."""

    def with_spy(mart):
        def write(*args):
            if mart.name == failing:
                raise OSError("the cluster went away")
            written.append(mart.name)
            return mart.write(*args)

        return replace(mart, write=write)

    return [with_spy(mart) for mart in MARTS]


def test_failed_refresh_resumes_from_first_incomplete_mart(spark, lake):
    written = []
    with pytest.raises(OSError):
        refresh(spark, *lake, make_spy_marts(written, failing="zones"))
    assert written == ["users"]

    resumed = collect_sorted_rows(refresh(spark, *lake, make_spy_marts(written)))
    assert written == ["users", "zones", "friends"]
    assert resumed == [("friends", 3, 2, 2), ("users", 1, 2, 2), ("zones", 2, 2, 2)]

    assert (
        collect_sorted_rows(refresh(spark, *lake, make_spy_marts(written))) == resumed
    )
    assert written == ["users", "zones", "friends"] * 2


def test_failed_refresh_restarts_when_new_events_arrive(spark, lake):
    written = []
    for message_id in (50, 51):
        make_nested_events_df(spark, [message(message_id, 3)]).write.parquet(
            lake[0], "append", "event_type"
        )
        with pytest.raises(OSError):
            refresh(spark, *lake, make_spy_marts(written, failing="zones"))
    assert written == ["users", "users"]


def test_valid_marts_pass_audit(spark, awkward_data):
    audit = mart_audit(spark, awkward_data).collect()
    assert {(row.mart, row.violations) for row in audit} == {
        ("users", 0),
        ("zones", 0),
        ("friends", 0),
    }


def test_audit_detects_each_rule_violation(spark):
    # These synthetic mart rows violate each rule exactly once.
    user_mart = make_df(
        spark,
        [
            (1, "A", None, None),
            (1, "A", 1, ["A"]),
            (2, "A", 2, ["A"]),
            (3, "A", 1, ["B"]),
            (4, "A", 2, ["A", "A"]),
        ],
        "user_id bigint, act_city string, travel_count bigint, travel_array array<string>",
    )
    zone_mart = make_df(
        spark,
        [
            ("1", day(1), day(1), 1, 1),
            ("1", day(1), day(1), 2, 2),
            ("2", day(32), day(1), 1, 1),
        ],
        "zone_id string, month date, week date, week_message bigint, month_message bigint",
    ).selectExpr(
        "*",
        "0 week_reaction",
        "0 week_subscription",
        "0 month_reaction",
        "0 month_subscription",
    )
    friend_mart = make_df(
        spark,
        [(1, 1), (1, 2), (1, 2), (2, 1), (3, 4), (4, 3)],
        "user_left bigint, user_right bigint",
    )
    audit = (
        audit_user_mart(user_mart)
        .union(audit_zone_mart(zone_mart))
        .union(audit_friend_mart(friend_mart))
    )
    assert [row.violations for row in audit.collect()] == [1] * 10
