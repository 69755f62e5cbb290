import os
from pathlib import Path

import pytest

from tests.odd_extract import generate_edge_case_tables, write_extract
from tests.support import settings
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the JVM's optimizing JIT compiler: its overhead outweighs the gain for hundreds of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate joining large tables on a cluster."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample extract {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=0)
    )


@pytest.fixture(scope="session")
def faulty_dir(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("faulty"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))
