import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from tests import station

# The tests run thousands of tiny jobs whose generated code is too short-lived to benefit from the optimizing JIT.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("echosift-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Daylight saving time starts in this zone within the data's date range. It must not affect any result.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def after_observing(spark):
    """Run an Observation to reproduce the session state after a CSV import, which counts rows as it writes them."""
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).collect()
    assert observation.get == {"rows": 3}


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def typical_dir() -> str:
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return station.write(station.awkward_tables(), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in station.awkward_tables().items()
    }
    return station.write(tables, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side():
    """Provide a thread pool to start a module's Spark jobs early, as each one is too small to saturate the cores."""
    pool = ThreadPoolExecutor(7)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def selected_cases(request) -> list[dict]:
    """Return the parameters of the module's test cases selected for this run."""
    items = (item for item in request.session.items if item.module is request.module)
    return [item.callspec.params for item in items if hasattr(item, "callspec")]
