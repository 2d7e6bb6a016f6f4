"""Check each query against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.compare import assert_matches_definition
from tests.conftest import LARGE_SCALE_CONF
from waypost.definitions import list_definition_names
from waypost.queries import QUERIES
from waypost.settings import INLINE_PLACES

DEFINED_QUERIES = [name for name in list_definition_names() if name in QUERIES]

# Together, these queries cover every code path that only very large or highly skewed inputs trigger.
SIZE_DEPENDENT_QUERIES = [
    "user_mart",
    "near_pairs",
    "round_trips",
    "frequent_routes",
    "relocations",
    "user_city_snapshots",
    "user_mobility",
    "impossible_travel",
    "fill_missing_locations",
    "zone_message_flows",
    "event_timezones",
    "locality_activity",
    "nearby_user_counts",
    "nearest_users",
    "user_hotspots",
    "repeated_encounters",
    "friend_candidate_funnel",
    "friend_top_suggestions",
    "friend_backtest",
    "channel_overlap",
    "similar_subscribers",
    "contact_communities",
    "user_mart_upsert",
    "stream_user_sessions",
    "stream_reaction_reach",
]


class Scenario(NamedTuple):
    folder: str
    conf: dict
    names: list[str]


SCENARIOS = {
    "awkward rows": Scenario("awkward_data", {}, DEFINED_QUERIES),
    "sample tables": Scenario("medium_data", {}, DEFINED_QUERIES),
    "split work": Scenario("awkward_data", LARGE_SCALE_CONF, SIZE_DEPENDENT_QUERIES),
    "long city list": Scenario(
        "awkward_data", {INLINE_PLACES.key: 2}, ["message_cities", "last_locations"]
    ),
    "no events": Scenario(
        "empty_data",
        {},
        [
            "user_mart",
            "zone_mart",
            "near_pairs",
            "nearest_users",
            "zone_activity_spikes",
        ],
    ),
}


def compare(spark, name, data_dir, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    assert_matches_definition(QUERIES[name](session, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because one small job leaves most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for params in selected_params:
        fixture_name, conf, _ = SCENARIOS[params["setup"]]
        data_dir = request.getfixturevalue(fixture_name)
        futures[params["setup"], params["name"]] = pool.submit(
            compare, spark, params["name"], data_dir, conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("setup", "name"),
    [(label, name) for label, scenario in SCENARIOS.items() for name in scenario.names],
)
def test_query_matches_sql_definition(comparisons, setup, name):
    comparisons[setup, name].result()


@pytest.mark.parametrize("folder", ["awkward_data", "medium_data"])
def test_friend_mart_matches_definition_excluding_processing_time(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    mart = QUERIES["friend_mart"](spark, data_dir)
    assert_matches_definition(
        mart.drop("processed_dttm"), "friend_mart_pairs", data_dir
    )
    assert mart.select("processed_dttm").dropna().distinct().count() == 1
