"""Tests for event staging, validation and place list ingestion, including quarantine routing."""

import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.compare import collect_sorted_rows
from tests.tables import make_df, message, make_nested_events_df, write_table
from waypost.dataset import Dataset
from waypost.plans.ingest.flat_layer import write_flat_layer
from waypost.plans.ingest.place_files import validate_city_list, write_places
from waypost.plans.ingest.staging import (
    stage_event_sample,
    stage_events,
    stage_roundtrip,
)
from waypost.sources.events import SchemaMismatch, read_nested_events
from waypost.sources.places import read_places, write_places_csv


def read_expected_events(spark, data_dir):
    """Read the events with empty event types converted to null, matching a partitioned write."""
    events = read_nested_events(spark, Dataset(spark, data_dir).events_path)
    return events.selectExpr(
        "event", "nullif(event_type, '') AS event_type", "date", "lat", "lon"
    )


def count_row_occurrences(events):
    return Counter(map(repr, events.collect()))


def test_full_staging_round_trip_is_lossless(spark, awkward_data):
    assert count_row_occurrences(
        stage_roundtrip(spark, awkward_data)
    ) == count_row_occurrences(read_expected_events(spark, awkward_data))


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_samples_five_percent_of_each_event_type(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sample = stage_event_sample(spark, data_dir)
    events = read_expected_events(spark, data_dir)
    assert not count_row_occurrences(sample) - count_row_occurrences(events)
    sample_counts = dict(sample.groupBy("event_type").count().collect())
    for event_type, row_count in events.groupBy("event_type").count().collect():
        assert (
            abs(sample_counts.get(event_type, 0) - 0.05 * row_count)
            <= 5 * math.sqrt(0.05 * 0.95 * row_count) + 3
        )


def test_staging_rejects_existing_target_and_invalid_fraction(
    spark, awkward_data, tmp_path
):
    source_path = Dataset(spark, awkward_data).events_path
    with pytest.raises(AnalysisException, match="already exists"):
        stage_events(spark, source_path, str(tmp_path))
    with pytest.raises(ValueError, match="fraction"):
        stage_events(spark, source_path, str(tmp_path / "new"), fraction=5)


def test_invalid_events_are_quarantined_with_status_and_original_values(
    spark, tmp_path
):
    rows = [
        message(1, 1),
        message(2, None),
        message(3, 1, on=None),
        message(4, 1, at=(999.0, 1.0)),
    ]
    source_path = write_table(tmp_path / "events.parquet", "geo_events", rows)
    write_flat_layer(
        spark, source_path, str(tmp_path / "layer"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "layer/event_type=message")).select(
            "message_id"
        )
    ) == [(1,)]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "message_id", "status", "lat"
    )
    assert collect_sorted_rows(quarantine) == [
        (2, "no_actor", 0.0),
        (3, "no_date", 0.0),
        (4, "bad_coordinates", 999.0),
    ]


def test_schema_mismatch_raises_before_writing(spark, tmp_path):
    events = make_nested_events_df(spark, [message(1, 1)])
    mismatched_events = events.withColumns(
        {"lat": events.lat.cast("string"), "event": events.event.dropFields("user")}
    )
    mismatched_events.write.parquet(str(tmp_path / "events"))
    with pytest.raises(
        SchemaMismatch, match="event.user is missing; lat is string, not double"
    ):
        write_flat_layer(
            spark,
            str(tmp_path / "events"),
            str(tmp_path / "layer"),
            str(tmp_path / "quarantine"),
        )
    assert not (tmp_path / "layer").exists()


def test_invalid_place_records_are_quarantined_with_raw_text(spark, tmp_path):
    # Synthetic file with one line for each type of validation error.
    content = "id;city;lat;lng\r1; Alba ;90;0,0\r\n\r2;Brae;1\n;Cora;1;2\r4;Dun;x;2\r5;Eyre;91;2"
    files = make_df(spark, [("a.csv", content)], "file_name string, content string")
    write_places(files, str(tmp_path / "places"), str(tmp_path / "quarantine"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "places"))) == [
        ("a.csv", 2, "1", "Alba", math.pi / 2, 0.0)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")).select(
            "line_no", "raw_line", "status"
        )
    ) == [
        (4, "2;Brae;1", "field_count"),
        (5, ";Cora;1;2", "no_id"),
        (6, "4;Dun;x;2", "bad_number"),
        (7, "5;Eyre;91;2", "out_of_range"),
    ]


def test_places_csv_round_trip(spark, tmp_path):
    places = [
        ("1", 'L\'Île "Nord"', -0.000001, 179.5),
        ("2", "Alba", 90.0, -3.25),
        ("3", "A;B\nC", 1.0, 2.0),
    ]
    write_places_csv(
        make_df(spark, places, "id string, city string, lat double, lon double"),
        str(tmp_path / "list"),
    )
    assert collect_sorted_rows(read_places(spark, str(tmp_path / "list"))) == [
        *places[:2],
        ("3", "A,B C", 1.0, 2.0),
    ]
    assert (
        next((tmp_path / "list").glob("*.csv"))
        .read_bytes()
        .startswith(b"id;city;lat;lng\r")
    )


def test_city_csv_treats_quotes_as_literals_and_rejects_extra_fields(spark, tmp_path):
    # Synthetic file that starts with a byte order mark. Its last row has semicolons in place of decimal commas.
    path = tmp_path / "cities.csv"
    path.write_bytes(
        '\ufeffid;city;lat;lng\r1;"Old Town;1,0;2,0\r2; B ;3;4\n3;C;-33;86;151;2\r\n'.encode()
    )
    assert collect_sorted_rows(read_places(spark, str(path))) == [
        ("1", '"Old Town', 1.0, 2.0),
        ("2", "B", 3.0, 4.0),
    ]
    validated = validate_city_list(spark, str(path)).select("id", "status")
    assert collect_sorted_rows(validated) == [
        ("1", "ok"),
        ("2", "ok"),
        (None, "field_count"),
    ]
