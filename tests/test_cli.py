"""CLI tests that run in the shared test SparkSession."""

import re
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.tables import BRAE, make_deliveries, message, write_dataset, write_table
from waypost.cli import main
from waypost.queries import QUERIES


@pytest.fixture
def folder(spark, tmp_path):
    feed = make_deliveries([message(2, 1, 2, BRAE)])
    return write_dataset(
        tmp_path, geo_events=[message(1, 1, to=2)], geo_event_feed=feed
    )


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)


def test_documentation_lists_every_query():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| \[(\w+)\]", query_docs, re.MULTILINE) == list(QUERIES)


def test_stage_merge_and_build(spark, folder):
    main(
        ["stage", f"{folder}/geo_events.parquet", f"{folder}/store", "--fraction", "1"]
    )
    main(["merge", f"{folder}/store", f"{folder}/geo_event_feed.parquet"])
    main(
        [
            "user-mart",
            f"{folder}/store",
            f"{folder}/geo_cities.parquet",
            f"{folder}/mart",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/mart").select("act_city", "home_city")
    ) == [("Brae", "Alba")]


def test_query_writes_its_result(spark, folder):
    main(["query", "correspondents", folder, "--output", f"{folder}/result"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/result").drop("last_date")
    ) == [(1, 2, 1), (2, 1, 0)]


def test_stream_processes_available_data_and_stops(spark, folder, tmp_path):
    (tmp_path / "landing").mkdir()
    write_table(
        tmp_path / "landing/first.parquet",
        "geo_event_feed",
        make_deliveries([message(2, 1, 2, BRAE)]),
    )
    command = ["stream", "zone-events", f"{folder}/landing", f"{folder}/job"]
    with pytest.raises(SystemExit, match="--cities"):
        main(command)
    main([*command, "--cities", f"{folder}/geo_cities.parquet"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/job/events").select("message_id", "zone_id")
    ) == [(2, "2")]
