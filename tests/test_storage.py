"""Test keyed tables and scratch storage."""

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.tables import make_df
from waypost.settings import BROADCAST_ROWS, COMPACT_AFTER
from waypost.storage.folders import build_id_range_filter, overwrite_balanced
from waypost.storage.keyed_table import KeyedTable
from waypost.storage.scratch import materialize, materialize_measured, scratch_scope

SCHEMA = "id bigint, value string"


@pytest.mark.parametrize("compact_after", [1, 16])
def test_upserts_and_deletions_by_key(spark, tmp_path, configure, compact_after):
    configure({COMPACT_AFTER.key: compact_after})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert table.version() is None and table.read().isEmpty()

    table.replace(0, make_df(spark, [(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    table.upsert(1, make_df(spark, [(None, "d"), (3, "e")], SCHEMA))
    table.upsert(
        2,
        make_df(
            spark, [(1, None, True), (3, "f", False)], f"{SCHEMA}, is_deleted boolean"
        ),
    )
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "f"), (None, "d")]
    assert collect_sorted_rows(table.read(1)) == [
        (1, "a"),
        (2, "b"),
        (3, "e"),
        (None, "d"),
    ]


def test_row_inserted_as_new_can_be_updated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(
        0, make_df(spark, [(1, "a", True), (2, "b", True)], f"{SCHEMA}, is_new boolean")
    )
    table.upsert(
        1,
        make_df(spark, [(1, "c", False), (3, "d", True)], f"{SCHEMA}, is_new boolean"),
    )
    assert collect_sorted_rows(table.read()) == [(1, "c"), (2, "b"), (3, "d")]
    assert collect_sorted_rows(table.written_in(1)) == [(1, "c"), (3, "d")]


def test_deleted_key_can_be_reinserted_as_new(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    cdc_schema = f"{SCHEMA}, is_deleted boolean, is_new boolean"
    table.replace(0, make_df(spark, [(1, "a"), (None, "b")], SCHEMA))
    table.upsert(
        1,
        make_df(spark, [(1, None, True, False), (None, None, True, False)], cdc_schema),
    )
    table.upsert(
        2, make_df(spark, [(1, "c", False, True), (None, "d", False, True)], cdc_schema)
    )
    table.upsert(3, make_df(spark, [(1, "e", False, False)], cdc_schema))
    assert [collect_sorted_rows(table.read(n)) for n in (1, 2, 3)] == [
        [],
        [(1, "c"), (None, "d")],
        [(1, "e"), (None, "d")],
    ]


def test_replace_without_range_partitioning_evaluates_input_once(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    df = spark.range(50, numPartitions=2).withColumn(
        "value", F.udf(lambda key: udf_calls.add(1))("id")
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(0, df, by_range=False)
    assert udf_calls.value == table.read().count() == 50


def test_key_lookup_above_broadcast_threshold_returns_requested_keys(
    spark, tmp_path, configure
):
    configure({BROADCAST_ROWS.key: 10})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    lookup_keys = [*range(-500, 500, 7), None]
    table.replace(
        0, make_df(spark, [(key, "a") for key in [*range(-500, 500), None]], SCHEMA)
    )
    result_df = table.read(
        among=make_df(spark, [(key,) for key in lookup_keys], "id int"),
        size=len(lookup_keys),
    )
    assert sorted((row.id for row in result_df.collect()), key=str) == sorted(
        lookup_keys, key=str
    )


def test_id_range_filter_merges_dense_ids_into_one_range(spark):
    ranges_df = spark.range(0, 30_000, 3).select("id", "id")
    assert (
        spark.range(30_000).filter(build_id_range_filter("id", ranges_df)).count()
        == 29_998
    )


def test_committed_version_is_not_overwritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.upsert(0, make_df(spark, [(1, "a")], SCHEMA))
    table.upsert(0, make_df(spark, [(1, "b")], SCHEMA))
    table.replace(0, make_df(spark, [(2, "c")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_uncommitted_version_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(0, make_df(spark, [(1, "a")], SCHEMA))
    uncommitted_df = make_df(spark, [(9, "half")], SCHEMA)
    writer = uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "000000000001-changes"))
    assert table.version() == 0

    table.upsert(1, make_df(spark, [(2, "b")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


def test_writer_expires_own_versions_and_lists_earlier_runs_as_superseded(
    spark, tmp_path, configure
):
    configure({COMPACT_AFTER.key: 1})
    KeyedTable(spark, str(tmp_path), SCHEMA, ["id"]).replace(
        0, make_df(spark, [(0, "a")], SCHEMA)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    for version in range(1, 9):
        table.upsert(version, make_df(spark, [(version, "a")], SCHEMA))
        assert len(list(tmp_path.iterdir())) <= 5
    assert table.read().count() == 9
    assert table.superseded() == [f"{tmp_path}/000000000000-full"]
    with pytest.raises(ValueError, match="superseded"):
        table.read(3)


def test_id_range_filter_covers_all_ranges_and_excludes_wide_gaps(spark):
    ranges = [(n, n + 2) for n in range(0, 400, 4)] + [
        (5_000, 5_100),
        (5_010, 5_020),
        (9_000, 9_000),
        (None, None),
    ]
    result_df = spark.range(10_000).filter(
        build_id_range_filter("id", make_df(spark, ranges, "low bigint, high bigint"))
    )
    required_ids = {n for low, high in ranges[:-1] for n in range(low, high + 1)}
    assert (
        required_ids
        <= {row.id for row in result_df.collect()}
        <= required_ids | set(range(400))
    )


def test_known_extent_builds_same_id_range_filter_in_one_pass(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = make_df(
        spark,
        [(-7, 3), (5_000, 5_100), (9_000, 9_500), (None, None)],
        "low bigint, high bigint",
    )
    range_filter = build_id_range_filter(
        "id", df.coalesce(1).mapInArrow(count_scans, df.schema), extent=(-7, 9_000)
    )
    assert scan_count.value == 1
    assert str(range_filter) == str(build_id_range_filter("id", df))


def test_overwrite_balanced_adds_files_to_meet_target_size(spark, tmp_path):
    df = spark.range(60_000).selectExpr("id", "xxhash64(id DIV 3) AS value")
    assert (
        overwrite_balanced(df, str(tmp_path), file_count=2, target_bytes=50_000).count()
        == 60_000
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("*.parquet")]
    assert (
        len(file_sizes) > 2 and 12_500 <= min(file_sizes) <= max(file_sizes) <= 100_000
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path, configure
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    (tmp_path / "someone-elses").touch()
    spark.conf.set("spark.checkpoint.dir", str(tmp_path))
    try:
        with scratch_scope():
            df = materialize(spark.range(3), "numbers")
            assert all(uri.startswith(tmp_path.as_uri()) for uri in df.inputFiles())
            assert collect_sorted_rows(df) == [(0,), (1,), (2,)]
    finally:
        spark.conf.unset("spark.checkpoint.dir")
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


@pytest.mark.parametrize(
    ("size", "expected"),
    [(4, {"rows": 4, "total": 6}), (0, {"rows": 0, "total": None})],
)
def test_materialize_measured_returns_dataframe_and_metrics(spark, size, expected):
    df, metrics = materialize_measured(
        spark.range(size).distinct(), "numbers", rows="count(*)", total="sum(id)"
    )
    assert (df.count(), metrics) == (size, expected)
