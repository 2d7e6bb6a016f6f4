"""Data skipping tests: a small batch must not read unrelated files or partitions of stored tables.

The tests deliberately corrupt those files, so reading them would fail the job.
"""

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.tables import (
    ALBA,
    BRAE,
    CORA,
    day,
    make_deliveries,
    make_events_df,
    join,
    message,
    make_nested_events_df,
    make_zone_map,
    write_table,
)
from waypost.plans.incremental.event_store import merge_deliveries
from waypost.plans.incremental.friend_pairs import UserFacts
from waypost.plans.incremental.user_mart import IncrementalUserMart
from waypost.plans.incremental.zone_mart import IncrementalZoneMart
from waypost.plans.marts import users
from waypost.plans.marts.users import build_user_mart
from waypost.plans.marts.zones import build_zone_mart
from waypost.settings import KEY_ROWS
from waypost.sources.events import read_events
from waypost.sources.feed import read_feed_stream
from waypost.streaming.social import JoinSuggestions
from waypost.streaming.users import TravelLogs
from waypost.streaming.zones import ZoneEventIngest

OLD_EVENTS = [message(1, 1, 1, ALBA), message(2, 1, 1, BRAE)]
RECENT_EVENTS = [message(900, 1, 60, ALBA), message(904, 1, 60, ALBA)]
BATCH_EVENTS = [message(902, 1, 60, CORA), message(904, 1, 60, ALBA)]


@pytest.fixture(autouse=True)
def one_row_per_file(configure):
    configure({"spark.sql.files.maxRecordsPerFile": 1})


def spoil(directory, should_corrupt=lambda row: True):
    """Corrupt the data pages of Parquet files whose rows all match the predicate. Footer statistics stay readable."""
    corrupted_count = 0
    for path in directory.rglob("*.parquet"):
        rows = pq.ParquetFile(path).read().to_pylist()
        if rows and all(map(should_corrupt, rows)):
            content = path.read_bytes()
            footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
            path.write_bytes(
                content[:4] + b"\xff" * (footer_offset - 4) + content[footer_offset:]
            )
            path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
            corrupted_count += 1
    assert corrupted_count


def drain(spark, job, landing_dir, events):
    landing_dir.mkdir(exist_ok=True)
    write_table(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        "geo_event_feed",
        make_deliveries(events),
    )
    return job.drain(read_feed_stream(spark, str(landing_dir), files_per_batch=1))


@pytest.mark.parametrize(
    ("stored_mart", "ledger", "build"),
    [
        (IncrementalUserMart, "message_ledger", build_user_mart),
        (IncrementalZoneMart, "event_ledger", build_zone_mart),
    ],
)
def test_mart_update_skips_old_messages_and_writes_plain_parquet(
    spark, tmp_path, stored_mart, ledger, build
):
    mart = stored_mart(spark, str(tmp_path), make_zone_map(spark))
    mart.start(make_events_df(spark, OLD_EVENTS + RECENT_EVENTS))
    spoil(tmp_path / ledger, lambda row: row["message_id"] < 900)
    mart.apply(make_events_df(spark, BATCH_EVENTS))
    expected_df = build(
        make_events_df(spark, OLD_EVENTS + RECENT_EVENTS + BATCH_EVENTS),
        make_zone_map(spark),
    )
    assert collect_sorted_rows(
        spark.read.parquet(mart.path).select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_batch_with_only_new_dates_needs_no_summary_merge(spark, tmp_path):
    mart = IncrementalUserMart(spark, str(tmp_path), make_zone_map(spark))
    mart.start(make_events_df(spark, OLD_EVENTS))
    mart.apply(make_events_df(spark, RECENT_EVENTS))
    assert collect_sorted_rows(
        spark.read.parquet(mart.days.table.newest_path()).selectExpr("boolean(is_new)")
    ) == [(True,)]
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        build_user_mart(
            make_events_df(spark, OLD_EVENTS + RECENT_EVENTS), make_zone_map(spark)
        )
    )


def test_initial_user_mart_is_published_without_rereading_ledger(spark, tmp_path):
    zone_map = make_zone_map(spark)
    events_df = make_events_df(spark, OLD_EVENTS + RECENT_EVENTS)
    mart = IncrementalUserMart(spark, str(tmp_path), zone_map)
    mart.ledger.start(users.deduplicate_messages(events_df, zone_map))
    mart.days.start()
    spoil(tmp_path / "message_ledger")
    mart.start(events_df)
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        build_user_mart(events_df, zone_map)
    )


def test_hot_key_detection_skips_low_volume_daily_summaries(
    spark, tmp_path, configure, monkeypatch
):
    configure({KEY_ROWS.key: 20_000, "spark.sql.files.maxRecordsPerFile": 0})
    hot_key_messages = [
        message(1_000 + i, 2, 61 + i // 20_000, (ALBA, BRAE)[i % 2])
        for i in range(60_000)
    ]
    zone_map = make_zone_map(spark)
    events_df = make_events_df(spark, OLD_EVENTS + RECENT_EVENTS + hot_key_messages)
    mart = IncrementalUserMart(spark, str(tmp_path), zone_map)
    mart.ledger.start(users.deduplicate_messages(events_df, zone_map))
    configure({"spark.sql.files.maxRecordsPerFile": 1})
    mart.days.start()
    spoil(tmp_path / "user_days", lambda row: row["user_id"] == 1)

    def raise_with_hot_keys(df, order):
        raise InterruptedError(*order.hot_keys)

    monkeypatch.setattr(users, "user_profiles", raise_with_hot_keys)
    with pytest.raises(InterruptedError) as exc_info:
        mart.start(events_df)
    assert exc_info.value.args == (2,)


def test_merge_skips_dates_between_batch_dates(spark, tmp_path):
    make_nested_events_df(
        spark, [*OLD_EVENTS, message(50, 1, 30), *RECENT_EVENTS]
    ).write.parquet(str(tmp_path), "append", "event_type")
    spoil(tmp_path, lambda row: row["date"] == day(30))
    merge_deliveries(
        str(tmp_path), make_nested_events_df(spark, [OLD_EVENTS[0], *BATCH_EVENTS])
    )
    stored_df = read_events(spark, str(tmp_path))
    result_df = stored_df.filter(stored_df.date.isin(day(1), day(60))).select(
        "message_id"
    )
    assert collect_sorted_rows(result_df) == [(1,), (2,), (900,), (902,), (904,)]


def test_facts_merge_does_not_read_or_write_unaffected_users(spark, tmp_path):
    rows = [message(user_id, user_id, to=user_id + 1) for user_id in (1, 50)] + [
        join(1, 9),
        join(50, 9),
    ]
    facts = UserFacts.of(make_events_df(spark, rows), str(tmp_path))
    spoil(tmp_path, lambda row: 50 in (row.get("user_id"), row.get("user_left")))
    facts.absorb(
        make_events_df(spark, [message(7, 1, 2, BRAE, to=2), join(1, 9), join(1, 8)])
    )
    assert collect_sorted_rows(facts.last_messages.written_in(1)) == [
        (1, day(2), 7, *BRAE)
    ]
    assert collect_sorted_rows(facts.memberships.written_in(1)) == [(1, 8)]
    assert facts.in_touch.written_in(1).isEmpty()


def test_travel_logs_reread_only_batch_date_partitions(spark, tmp_path):
    job = TravelLogs(spark, str(tmp_path / "job"), make_zone_map(spark))
    drain(spark, job, tmp_path / "landing", OLD_EVENTS + RECENT_EVENTS)
    spoil(tmp_path / f"job/visits/date={day(1)}")
    logs_df = drain(spark, job, tmp_path / "landing", BATCH_EVENTS)
    assert collect_sorted_rows(logs_df) == [
        (1, 4, ["Brae", "Alba", "Cora", "Alba"], day(60))
    ]


def test_ingestion_uses_no_state_store_and_deduplicates_only_against_batch_dates(
    spark, tmp_path
):
    job = ZoneEventIngest(spark, str(tmp_path / "job"), make_zone_map(spark))
    drain(spark, job, tmp_path / "landing", OLD_EVENTS + RECENT_EVENTS)
    spoil(tmp_path / f"job/digests/date={day(1)}")
    assert drain(spark, job, tmp_path / "landing", BATCH_EVENTS).count() == 5
    assert not (tmp_path / "job/checkpoint/state").exists()


def test_suggestions_read_only_batch_channels_and_do_not_reread_history(
    spark, tmp_path
):
    history_df = make_events_df(
        spark,
        [*(message(user_id, user_id) for user_id in (1, 2, 3)), join(2, 8), join(3, 9)],
    )
    JoinSuggestions(spark, str(tmp_path / "job"), history_df)
    spoil(tmp_path / "job", lambda row: row.get("user_id") == 3)
    job = JoinSuggestions(spark, str(tmp_path / "job"), history_df.limit(0))
    assert collect_sorted_rows(
        drain(spark, job, tmp_path / "landing", [join(1, 8)])
    ) == [(1, 8, 2, 0.0)]
