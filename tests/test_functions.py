"""Check column expressions against plain Python equivalents. Malformed strings are synthetic test data."""

import datetime as dt
import math
import random
from zoneinfo import ZoneInfo

import pytest

from tests.compare import great_circle_km
from tests.tables import event, make_events_df, make_df, message
from waypost.functions.geo import haversine_km, is_valid_position, parse_degrees
from waypost.functions.times import to_local_timestamp, parse_utc_timestamp, to_utc_ntz
from waypost.sources.events import fingerprint
from waypost.sources.timezones import with_known_tz


def values(spark, rows, schema, column):
    return [row[0] for row in make_df(spark, rows, schema).select(column).collect()]


def test_haversine_matches_reference_formula(spark):
    rng = random.Random(1)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    pairs = [*zip(points, points[1:]), *zip(points, points)]
    pairs += [((0.0, 179.99), (0.0, -179.99)), ((90.0, 0.0), (-90.0, 7.0))]
    pairs += [((40.0, 5.0), (40.0 + 1.3**-power * 40, 5.0)) for power in range(60)]
    actual = values(
        spark,
        [a + b for a, b in pairs],
        "a double, b double, c double, d double",
        haversine_km(*"abcd"),
    )
    assert actual == pytest.approx(
        [great_circle_km(a, b) for a, b in pairs], rel=1e-12, abs=1e-10
    )


def test_haversine_returns_null_for_null_coordinate(spark):
    assert values(
        spark, [(None, 1.0), (1.0, None)], "a double, b double", haversine_km(*"abab")
    ) == [None, None]


def test_is_valid_position_never_returns_null(spark):
    rows = [
        (90.0, -180.0),
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.nan),
        (90.1, 0.0),
        (0.0, math.inf),
    ]
    assert (
        values(spark, rows, "lat double, lon double", is_valid_position())
        == [True] + [False] * 6
    )


def test_parse_degrees_accepts_decimal_comma_or_point(spark):
    cases = {" -1,5 ": -1.5, "2.25": 2.25, "7": 7.0}
    cases |= dict.fromkeys(["", None, "1,", ",5", "+1", "1e1", "NaN", "1\n", "٣"])
    assert values(
        spark, [(text,) for text in cases], "text string", parse_degrees("text")
    ) == list(cases.values())


def exact_moment(text):
    try:
        parsed = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    is_canonical = len(text) == 19 and parsed.isoformat(" ") == text
    return (
        (parsed - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
        if is_canonical
        else None
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_parses_only_valid_canonical_timestamps(spark, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    valid_inputs = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1969-12-31 00:00:01",
        "0001-01-01 00:00:00",
    ]
    inputs = [
        *valid_inputs,
        "9999-12-31 23:59:59",
        "1582-10-10 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "",
    ]
    inputs += [
        "2024-01-01",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.0",
        "2024-01-01 00:00:00\n",
    ]
    inputs += ["2024-1-1 0:0:0.0000"]
    inputs += [
        text[:n] + replacement + text[n + 1 :]
        for text in valid_inputs
        for n in range(19)
        for replacement in "069 .:+-TZ\t\né"
    ]
    rng = random.Random(2)
    for _ in range(5000):
        inputs.append(
            "".join(
                rng.choice("01 .:+-TZ") if rng.random() < 0.12 else char
                for char in valid_inputs[1]
            )
        )
    actual = values(
        spark, [(text,) for text in inputs], "datetime string", parse_utc_timestamp()
    )
    assert actual == list(map(exact_moment, inputs))


def test_local_timestamps_respect_daylight_saving(spark):
    timestamps = [1712415600 + 900 * step for step in range(-8, 9)] + [0, 2_020_000_000]
    timezones = ("Australia/Lord_Howe", "Australia/Sydney", "Asia/Kathmandu")
    rows = [(tz, timestamp) for tz in timezones for timestamp in timestamps]
    expected = [
        dt.datetime.fromtimestamp(timestamp, ZoneInfo(tz)).replace(tzinfo=None)
        for tz, timestamp in rows
    ]
    epoch_df = make_df(spark, [*rows, (None, 0)], "tz string, moment bigint")
    local_df = epoch_df.withColumn(
        "local", to_local_timestamp("tz", ["Australia/Sydney"])
    ).select(to_utc_ntz("local"))
    assert [local_time for (local_time,) in local_df.collect()] == [*expected, None]


def test_recognizes_only_exact_iana_timezone_names(spark):
    cases = {"Europe/Paris": "Europe/Paris", "UTC": "UTC", "EST": "Etc/GMT+5"}
    cases |= dict.fromkeys(
        ["europe/paris", " UTC", "+10:00", "PST", "Australia/Atlantis", "", None]
    )
    assert (
        dict(
            with_known_tz(
                make_df(spark, [(name,) for name in cases], "tz string")
            ).collect()
        )
        == cases
    )


def test_fingerprints_are_equal_only_for_equal_events(spark):
    groups = [
        [message(1, 2, at=(0.0, math.nan)), message(1, 2, at=(-0.0, math.nan))],
        [message(1, 2, at=(0.0, None))],
        [message(1, None, to=2)],
        [message(1, 2, message=None)],
        [message(1, 2, message="")],
        [message(1, 2, datetime="")],
        [message(1, 2, datetime="a", message="b")],
        [message(1, 2, datetime="ab", message="")],
        [message(12, None)],
        [event("x"), {**event("x"), "event": None}],
    ]
    digests = make_events_df(spark, sum(groups, [])).select(fingerprint()).collect()
    group_ids = [group_id for group_id, group in enumerate(groups) for _ in group]
    assert len(set(digests)) == len(set(zip(group_ids, digests))) == len(groups)
