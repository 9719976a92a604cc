import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chainwright.registry import jobs
from tests.building import TABLE_SCHEMAS, write_fleet
from tests.unruly import generate_fuzz_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session that keeps small data in multiple partitions and uses a DST time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = spark.conf.getAll

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key, _ in spark.conf.getAll.items() - original_conf.items():
        if key in original_conf:
            spark.conf.set(key, original_conf[key])
        else:
            spark.conf.unset(key)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables to a temporary fleet folder and runs a job."""

    def write_tables_and_run(name: str, **kwargs):
        tables = {
            table: kwargs.pop(table) for table in TABLE_SCHEMAS if table in kwargs
        }
        return jobs()[name](spark, write_fleet(tmp_path / "fleet", **tables), **kwargs)

    return write_tables_and_run


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def unruly_fleet(tmp_path_factory) -> str:
    return write_fleet(
        tmp_path_factory.mktemp("unruly"), **generate_fuzz_tables(seed=2)
    )


@pytest.fixture(params=["medium_fleet", "unruly_fleet"])
def any_fleet(request) -> str:
    return request.getfixturevalue(request.param)
