import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from kerbline.session import build_session, temporary_settings
from kerbline.sources.files import Location
from kerbline.sources.lake import Lake
from tests import awkward_city
from tests.building import write_inputs

JVM_OPTIONS = (
    # Tests run thousands of tiny jobs, which are faster with only the C1 JIT compiler.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=1g",
    f"-Dderby.stream.error.file={os.devnull}",
)


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so queries are planned as if all tables were large."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(Location(spark, str(tmp_path / "lake")))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, spark) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward_city.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, spark) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
