import os

import pytest

from tests import awkward, tables
from waypost import settings
from waypost.session import build_session

# Lower the thresholds so that a few thousand rows exercise the code paths for large, skewed inputs.
LARGE_SCALE_CONF = {
    settings.KEY_ROWS.key: 20,
    settings.CROWD_POINTS.key: 3,
    settings.TILE_TARGETS.key: 25,
    settings.BLOCK_ROWS.key: 6,
    settings.BROADCAST_ROWS.key: 0,
    settings.CELL_COST.key: 1,
    settings.COMPACT_AFTER.key: 1,
    settings.SMALL_SET.key: 7,
    settings.HUB_DEGREE.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny jobs, which are faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("waypost-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return tables.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(configure):
    configure(LARGE_SCALE_CONF)
