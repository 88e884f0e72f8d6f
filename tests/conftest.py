import os

import pytest

from coverlift.plans.model_tables import model_data
from coverlift.session import start_session
from tests.building import (
    read_sources,
    with_dirty_data,
    with_skewed_keys,
    write_sources,
)

TEST_SESSION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark():
    return start_session("local[*]", TEST_SESSION_CONF)


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic query plans on large data."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory):
    """The small dataset with nulls, edge-case values and duplicates in every column that allows them."""
    return write_sources(
        tmp_path_factory.mktemp("rough"), **with_dirty_data(read_sources(small_dir))
    )


@pytest.fixture(scope="session")
def crowded_dir(small_dir, tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("crowded"), **with_skewed_keys(read_sources(small_dir))
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def rough_output(spark, rough_dir, tmp_path_factory):
    """An output directory prepopulated with the model table built from `rough_dir`."""
    output_dir = str(tmp_path_factory.mktemp("rough_output"))
    model_data(spark, rough_dir, output_dir)
    return output_dir


@pytest.fixture(scope="session")
def empty_output(spark, empty_dir, tmp_path_factory):
    """An output directory prepopulated with an empty model table."""
    output_dir = str(tmp_path_factory.mktemp("empty_output"))
    model_data(spark, empty_dir, output_dir)
    return output_dir


def pytest_make_parametrize_id(val):
    return getattr(val, "__name__", None)
