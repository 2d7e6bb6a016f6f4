"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from tests.tables import make_df
from waypost.dataset import Dataset
from waypost.operators.zone_map import ZoneMap
from waypost.plans.ingest.staging import stage_events
from waypost.plans.marts.friends import build_friend_mart
from waypost.plans.marts.users import (
    build_act_cities,
    build_home_cities,
    build_last_activity,
    build_user_mart,
)
from waypost.plans.marts.zones import build_zone_mart
from waypost.settings import INLINE_PLACES
from waypost.sources.events import flatten


@pytest.fixture(scope="module")
def lake(spark, small_data, tmp_path_factory):
    """Return events read from a directory partitioned by event type, along with the zone map."""
    dataset = Dataset(spark, small_data)
    staged_df = stage_events(
        spark,
        dataset.events_path,
        str(tmp_path_factory.mktemp("lake") / "events"),
        fraction=1,
    )
    return flatten(staged_df), dataset.zones()


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("build", [build_user_mart, build_zone_mart, build_friend_mart])
def test_mart_plans_avoid_unscalable_operators_python_udfs_and_message_text(
    lake, explain, build
):
    plan = explain(build(*lake), "formatted")
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython|InArrow|message:string",
        plan,
    )


def test_user_mart_scans_message_partition_once_and_shuffles_twice(lake, explain):
    mart_df = build_user_mart(*lake)
    assert re.search(
        r"PartitionFilters: \[.*event_type#\d+ = message", explain(mart_df, "formatted")
    )
    assert re.findall("Exchange|FileScan", explain(mart_df)) == [
        "Exchange",
        "Exchange",
        "FileScan",
    ]


@pytest.mark.parametrize(
    "build", [build_act_cities, build_home_cities, build_last_activity]
)
def test_user_mart_column_builders_avoid_collect_list(lake, explain, build):
    assert "collect_list" not in explain(build(*lake))


def test_max_inline_places_fit_one_codegen_stage_within_jit_limit(spark, lake, explain):
    places = [(str(n), n + 0.5, 2.0 * n) for n in range(INLINE_PLACES.default)]
    zones = ZoneMap(make_df(spark, places, "id string, lat double, lon double"))
    matched_df = zones.match(lake[0]).select("zone_id", "distance")
    assert not re.findall("Exchange|Join", explain(matched_df))
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", explain(matched_df, "codegen")
    )
    assert int(method_size) < 8000
