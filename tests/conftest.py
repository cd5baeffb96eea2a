"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the data folders sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from gangway.runtime import build_session
from gangway.sources.splits import PassengerReadResult, PassengerSource
from gangway.sources.tables import read_table
from tests import awkward_tables


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def override_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_slices(set_conf):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def usable_passengers(spark, small_dir):
    """Return a function that selects the first ``count`` valid training rows, without the key column."""
    valid_condition = "survived IN (0, 1) AND sex IN ('male', 'female') AND pclass > 0 AND sibsp >= 0 AND parch >= 0"
    passengers = (
        read_table(spark, small_dir, "passengers_train")
        .filter(valid_condition)
        .orderBy("passenger_id")
    )
    return lambda count: passengers.limit(count).drop("passenger_id")


@pytest.fixture(scope="session")
def sample_source(usable_passengers):
    """Return a function that creates a source with ``count`` valid passengers."""
    return lambda count: PassengerSource(
        "sample", lambda _: PassengerReadResult(usable_passengers(count))
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write_test_tables(
        tmp_path_factory.mktemp("awkward"), rows=600
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write_test_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize over typical tables, edge-case tables with partition coalescing disabled, and empty tables."""
    if request.param == "awkward_dir":
        request.getfixturevalue("many_slices")
    return request.getfixturevalue(request.param)
