"""Test purging dormant users from an event store against hand-computed results."""

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.tables import (
    day,
    make_deliveries,
    event,
    join,
    message,
    make_nested_events_df,
    write_dataset,
)
from waypost.cli import main
from waypost.plans.incremental.retention import purge_store
from waypost.sources.events import SchemaMismatch, read_nested_events

CUTOFF = day(10)

# User 1 is dormant. User 2 is active on the cutoff date, 3 has only undated activity, 4 is active again in the
# feed, and 5 has no activity.
DELETED_EVENTS = [message(1, 1, 9, to=2), message(2, 1, None), join(1, 70, 9)]
UNAFFECTED_EVENTS = [
    message(3, 3, None, to=5),
    message(4, 4, 9, to=3),
    message(4, 4, 9, to=3),
    {**event("message", 9), "event": None},
]
REFERENCING_EVENTS = [
    message(5, 2, 10, to=1, user=2),
    message(6, 2, 10, to=4, user=1),
    message(7, None, 10, to=1),
]
MASKED_EVENTS = [
    message(5, 2, 10, user=2),
    message(6, 2, 10, to=4),
    message(7, None, 10),
]


@pytest.fixture
def paths(tmp_path):
    feed = make_deliveries([join(4, 70, None), message(8, 2, 11, to=1)])
    data_dir = write_dataset(
        tmp_path,
        geo_events=[*DELETED_EVENTS, *UNAFFECTED_EVENTS, *REFERENCING_EVENTS],
        geo_event_feed=feed,
    )
    return (
        f"{data_dir}/geo_events.parquet",
        f"{data_dir}/geo_event_feed.parquet",
        f"{data_dir}/purged",
    )


def assert_stored_events(spark, path, events):
    assert_same_rows(
        collect_sorted_rows(read_nested_events(spark, path)),
        collect_sorted_rows(make_nested_events_df(spark, events)),
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_purge_deletes_and_masks_only_dormant_user_data(
    spark, request, paths, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("as_if_huge")
    counts_df = purge_store(spark, *paths, CUTOFF)
    assert_stored_events(spark, paths[2], [*UNAFFECTED_EVENTS, *MASKED_EVENTS])
    expected = [
        ("message", None, 2, 1, 0, 1),
        ("message", day(9), 4, 1, 0, 3),
        ("message", day(10), 3, 0, 3, 3),
        ("subscription", day(9), 1, 1, 0, 0),
    ]
    assert_same_rows(collect_sorted_rows(counts_df), expected)


def test_purge_is_idempotent(spark, paths):
    store_path, feed_path, target_path = paths
    main(["purge", store_path, feed_path, target_path, "--cutoff", str(CUTOFF)])
    main(
        [
            "purge",
            target_path,
            feed_path,
            f"{target_path}-again",
            "--cutoff",
            str(CUTOFF),
        ]
    )
    assert_stored_events(
        spark, f"{target_path}-again", [*UNAFFECTED_EVENTS, *MASKED_EVENTS]
    )


def test_invalid_arguments_raise_without_modifying_store(spark, paths):
    store_path, feed_path, target_path = paths
    with pytest.raises(SchemaMismatch):
        purge_store(
            spark,
            store_path,
            feed_path.replace("geo_event_feed", "geo_cities"),
            target_path,
            CUTOFF,
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        purge_store(spark, store_path, feed_path, store_path, CUTOFF)
    assert_stored_events(
        spark, store_path, [*DELETED_EVENTS, *UNAFFECTED_EVENTS, *REFERENCING_EVENTS]
    )


def test_purge_handles_empty_store(spark, empty_data, tmp_path):
    store_path, feed_path = (
        f"{empty_data}/{table}.parquet" for table in ("geo_events", "geo_event_feed")
    )
    assert (
        purge_store(
            spark, store_path, feed_path, str(tmp_path / "purged"), CUTOFF
        ).count()
        == 0
    )
