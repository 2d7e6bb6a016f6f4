"""Incremental table updates apply new events, are idempotent and recover from interruptions."""

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import (
    ALBA,
    BRAE,
    CORA,
    day,
    event,
    make_events_df,
    make_df,
    join,
    message,
    make_nested_events_df,
    make_zone_map,
)
from waypost.plans.incremental.event_store import merge_deliveries
from waypost.plans.incremental.friend_pairs import (
    UserFacts,
    apply_changes,
    find_changes,
    open_published_pairs,
)
from waypost.plans.incremental.localities import LocalityStore
from waypost.plans.incremental.user_mart import IncrementalUserMart
from waypost.plans.incremental.zone_mart import IncrementalZoneMart
from waypost.plans.marts.users import build_user_mart, deduplicate_messages
from waypost.plans.marts.zones import build_zone_mart
from waypost.plans.travel.snapshots import write_snapshots
from waypost.settings import KEY_ROWS
from waypost.sources.events import read_events
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import materialize

NEAR_CORA = (0.1, 30.0)
STORED_EVENTS = [
    message(1, 1, 1, ALBA),
    message(5, 1, 9, ALBA),
    message(7, 2, 40, NEAR_CORA),
    message(8, 4, 100, CORA),
]

# A late-arriving message in the middle of a history, and a duplicate id that supersedes user 2's only message.
BATCH_EVENTS = [message(3, 1, 4, BRAE), message(7, 3, 70, CORA)]


def list_parquet_files(directory):
    return sorted(path.name for path in directory.glob("*.parquet"))


def stop(*arguments):
    raise OSError("the cluster went away")


def test_incremental_user_mart_matches_full_build_after_failure(
    spark, tmp_path, monkeypatch
):
    zones = make_zone_map(spark)
    batch = make_events_df(spark, BATCH_EVENTS)
    failing_mart = IncrementalUserMart(spark, str(tmp_path), zones)
    failing_mart.start(make_events_df(spark, STORED_EVENTS))
    monkeypatch.setattr(failing_mart.mart, "upsert", stop)
    with pytest.raises(OSError):
        failing_mart.apply(batch)

    expected = collect_sorted_rows(
        build_user_mart(make_events_df(spark, STORED_EVENTS + BATCH_EVENTS), zones)
    )
    assert [row[0] for row in expected] == [1, 3, 4]
    resumed_mart = IncrementalUserMart(spark, str(tmp_path), zones)
    for _ in range(2):
        resumed_mart.apply(batch)
        assert collect_sorted_rows(resumed_mart.mart.read()) == expected


def test_emptied_day_can_be_repopulated(spark, tmp_path):
    zones = make_zone_map(spark)
    backfill = [message(6, 2, 40, BRAE), message(None, 2, None, ALBA)]
    mart = IncrementalUserMart(spark, str(tmp_path), zones)
    mart.start(make_events_df(spark, STORED_EVENTS))
    for batch in (BATCH_EVENTS, backfill):
        mart.apply(make_events_df(spark, batch))
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        build_user_mart(
            make_events_df(spark, STORED_EVENTS + BATCH_EVENTS + backfill), zones
        )
    )


def test_user_mart_matches_full_build_with_null_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    zones, applied_events = make_zone_map(spark), []
    mart = IncrementalUserMart(spark, str(tmp_path), zones)
    mart.start(make_events_df(spark, applied_events))
    assert mart.read().isEmpty()
    # The last batch supersedes user 1's only message, which empties their bucket.
    null_key_events = [message(None, 1, None, NEAR_CORA)] * 2 + [message(4, None)]
    for batch in (
        null_key_events,
        [],
        [message(None, 2, 3, CORA), message(-9, 2, None), message(0, 0)],
    ):
        applied_events += batch
        mart.apply(make_events_df(spark, batch))
        assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
            build_user_mart(make_events_df(spark, applied_events), zones)
        )
    assert [row[0] for row in collect_sorted_rows(mart.read())] == [0, 2]


def test_supports_legacy_day_summaries_without_message_counts(
    spark, tmp_path, configure
):
    configure({KEY_ROWS.key: 4})
    zones = make_zone_map(spark)
    events = STORED_EVENTS + [
        message(10 + n, 1, 9 + n, (ALBA, BRAE)[n % 2]) for n in range(9)
    ]
    legacy_mart = IncrementalUserMart(spark, str(tmp_path), zones)
    days_table = legacy_mart.days.table
    legacy_mart.days.table = KeyedTable(
        spark,
        days_table.path,
        days_table.read().drop("n_messages").schema.toDDL(),
        days_table.keys,
    )
    legacy_mart.ledger.start(deduplicate_messages(make_events_df(spark, events), zones))
    legacy_mart.days.start()

    mart = IncrementalUserMart(spark, str(tmp_path), zones)
    mart.apply(make_events_df(spark, BATCH_EVENTS))
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        build_user_mart(make_events_df(spark, events + BATCH_EVENTS), zones)
    )


def test_incremental_zone_mart_rewrites_only_changed_partitions_after_failure(
    spark, tmp_path, monkeypatch
):
    zones = make_zone_map(spark)
    batch = make_events_df(spark, BATCH_EVENTS)
    april_partition = tmp_path / "mart_zones/month=2024-04-01"
    failing_mart = IncrementalZoneMart(spark, str(tmp_path), zones)
    failing_mart.start(make_events_df(spark, STORED_EVENTS))
    april_files = list_parquet_files(april_partition)
    monkeypatch.setattr(failing_mart.cells, "replace", stop)
    with pytest.raises(OSError):
        failing_mart.apply(batch)

    resumed_mart = IncrementalZoneMart(spark, str(tmp_path), zones)
    assert resumed_mart.apply(batch) == {day(1), day(32), day(61)}
    assert resumed_mart.apply(batch) == set()
    assert collect_sorted_rows(resumed_mart.read()) == collect_sorted_rows(
        build_zone_mart(make_events_df(spark, STORED_EVENTS + BATCH_EVENTS), zones)
    )
    assert list_parquet_files(april_partition) == april_files != []


def test_apply_raises_on_uninitialized_mart(spark, tmp_path):
    with pytest.raises(RuntimeError, match="not been started"):
        IncrementalUserMart(spark, str(tmp_path), make_zone_map(spark)).apply(
            make_events_df(spark, BATCH_EVENTS)
        )


def test_merge_deduplicates_redelivered_events(spark, tmp_path):
    store_path = str(tmp_path / "store")
    existing = make_nested_events_df(
        spark, [message(1, 1), message(1, 1), event(None, None)]
    )
    existing.write.parquet(store_path, partitionBy="event_type")
    delivered = [
        message(2, 1),
        message(1, 1),
        message(2, 1),
        message(2, 1, message=""),
        event("", None),
    ]
    for batch in (delivered[:1], delivered, delivered):
        merge_deliveries(store_path, make_nested_events_df(spark, batch))
    merged = read_events(spark, store_path).select("message_id", "message")
    assert collect_sorted_rows(merged) == [
        (1, None),
        (1, None),
        (2, ""),
        (2, None),
        (None, None),
    ]


def test_locality_store_handles_duplicate_and_out_of_order_files(spark, tmp_path):
    # The files are synthetic, including the malformed last line.
    contents = {
        "1.csv": "id;city;lat;lng\r1;Early;1;1\r2;New;2;2",
        "2.csv": "id;city;lat;lng\r1;;3;3\rbroken",
    }
    store = LocalityStore(spark, str(tmp_path))
    store.start(
        make_df(
            spark,
            [("1", "Old", 0.0, 0.0)],
            "id string, city string, lat double, lon double",
        )
    )
    for file_name in ("2.csv", "1.csv", "2.csv"):
        store.apply(
            make_df(
                spark,
                [(file_name, contents[file_name])],
                "file_name string, content string",
            )
        )
    assert collect_sorted_rows(store.table.read()) == [
        ("1", None, 3.0, 3.0, "2.csv"),
        ("2", "New", 2.0, 2.0, "1.csv"),
    ]
    assert collect_sorted_rows(store.quarantine.read()) == [
        ("2.csv", 3, "broken", "field_count")
    ]


def test_applying_pair_changes_is_idempotent(spark, tmp_path):
    rows = [message(user, user) for user in (1, 2, 3)] + [join(1, 9), join(2, 9)]
    facts = UserFacts.of(make_events_df(spark, rows), str(tmp_path / "facts"))
    table = open_published_pairs(spark, str(tmp_path / "pairs"))
    table.replace(0, facts.neighbourhood().suggested_pairs())
    new_events = make_events_df(spark, [message(4, 1, 2, to=2), join(3, 9)])
    changes = materialize(find_changes(table.read(), facts, new_events), "changes")
    assert collect_sorted_rows(changes) == [
        (1, 2, "removed", "wrote"),
        (1, 3, "added", None),
        (2, 3, "added", None),
    ]
    for _ in range(2):
        apply_changes(table, changes)
        assert collect_sorted_rows(table.read()) == [(1, 3), (2, 3)]


def test_snapshot_rerun_overwrites_only_target_month(spark, tmp_path):
    zones = make_zone_map(spark)
    rows = [message(1, 1, 1, ALBA), message(9, 1, 70, ALBA)]
    write_snapshots(make_events_df(spark, rows), zones, str(tmp_path))
    snapshots = write_snapshots(
        make_events_df(spark, [*rows, message(5, 1, 40, BRAE)]),
        zones,
        str(tmp_path),
        day(45),
    )
    expected = [(day(1), "1", 0), (day(32), "2", 1), (day(61), "1", 0)]
    assert (
        collect_sorted_rows(snapshots.select("month", "zone_id", "travel_count"))
        == expected
    )
