"""Test that streams neither lose nor duplicate data when they fail between writing a batch and committing it."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_definition, collect_sorted_rows
from tests.tables import (
    NULL_POSITION,
    make_deliveries,
    message,
    make_zone_map,
    write_table,
)
from waypost.dataset import Dataset
from waypost.sources.feed import read_feed_stream, replay_feed
from waypost.streaming.social import JoinSuggestions, ReactionReach
from waypost.streaming.users import LastLocations, TravelLogs, UserSessions
from waypost.streaming.zones import ZoneCounts, ZoneEventIngest

JOBS = {
    "stream_zone_events": lambda dataset, root: ZoneEventIngest(
        dataset.spark, root, dataset.zones()
    ),
    "stream_zone_counts": lambda dataset, root: ZoneCounts(
        dataset.spark, root, dataset.zones()
    ),
    "stream_last_locations": lambda dataset, root: LastLocations(
        dataset.spark, root, dataset.zones()
    ),
    "stream_travel_log": lambda dataset, root: TravelLogs(
        dataset.spark, root, dataset.zones()
    ),
    "stream_user_sessions": lambda dataset, root: UserSessions(
        dataset.spark, root, dataset.zones()
    ),
    "stream_reaction_reach": lambda dataset, root: ReactionReach(dataset.spark, root),
    "stream_friend_suggestions": lambda dataset, root: JoinSuggestions(
        dataset.spark, root, dataset.events()
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_restart_is_idempotent(
    spark, awkward_data, tmp_path, monkeypatch, name
):
    dataset = Dataset(spark, awkward_data)
    stream = replay_feed(dataset.nested_feed(), batches=3)
    job = JOBS[name](dataset, str(tmp_path))
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("the cluster went away")

    monkeypatch.setattr(job, "store", store_then_fail)
    with pytest.raises(StreamingQueryException, match="the cluster went away"):
        job.drain(stream)
    assert_matches_definition(
        JOBS[name](dataset, str(tmp_path)).drain(stream), name, awkward_data
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes events to a new landing file, runs a job until caught up, and returns its result."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, events):
        write_table(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            "geo_event_feed",
            make_deliveries(events),
        )
        return job.drain(read_feed_stream(spark, str(landing_dir), files_per_batch=1))

    return write_and_process


def test_late_event_merges_two_sessions(spark, tmp_path, deliver):
    job = UserSessions(spark, str(tmp_path / "job"), make_zone_map(spark))
    initial_events = [
        message(1, 1, datetime=f"2024-01-01 {time}")
        for time in ("10:00:00", "11:00:00", "11:30:01")
    ]
    assert deliver(job, initial_events).count() == 3
    sessions_df = deliver(job, [message(2, 1, datetime="2024-01-01 10:30:00")])
    assert collect_sorted_rows(
        sessions_df.select("started_at", "ended_at", "event_count")
    ) == [
        (dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11), 3),
        (dt.datetime(2024, 1, 1, 11, 30, 1), dt.datetime(2024, 1, 1, 11, 30, 1), 1),
    ]


def test_future_timestamp_is_quarantined_without_affecting_other_events(
    spark, tmp_path, deliver
):
    job = ZoneCounts(spark, str(tmp_path / "job"), make_zone_map(spark))
    timestamps = [
        "2034-01-01 00:00:00",
        "2023-12-30 01:00:00",
        "2023-12-30 01:59:59",
        None,
    ]
    counts_df = deliver(
        job,
        [message(n, 1, datetime=timestamp) for n, timestamp in enumerate(timestamps)],
    )
    assert collect_sorted_rows(counts_df) == [(dt.date(2023, 12, 30), "1", 1, 0, 0)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.root}/late").select("feed_id")
    ) == [(0,), (2,), (3,)]


def test_unlocated_events_are_quarantined_without_duplicates(spark, tmp_path, deliver):
    job = ZoneEventIngest(spark, str(tmp_path / "job"), make_zone_map(spark))
    for _ in range(2):
        assert (
            deliver(job, [message(1, 1), message(2, 1, at=NULL_POSITION)]).count() == 1
        )
    assert (tmp_path / "job/events/event_type=message").is_dir()
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.root}/unlocated").select("message_id")
    ) == [(2,)]
