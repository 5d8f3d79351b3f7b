"""Fixtures shared by all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import nullcontext
from pathlib import Path

import pytest

from feedmart.session import start_session
from feedmart.sources.media_lake import MediaLake
from feedmart.sources.message_lake import MessageLake
from feedmart.sources.store import Store
from feedmart.storage import scratch_scope
from tests.odd_dataset import write_empty_dataset, write_edge_case_dataset
from tests.support import large_data_paths

JVM_OPTIONS = (
    # Cluster hosts often lack a UTF-8 locale, so results must not depend on one.
    "-Dfile.encoding=US-ASCII",
    # The tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    }
    # Retry failed tasks, as a cluster would.
    session = start_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_dataset(spark, dataset_dir)
    return dataset_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    dataset_dir = str(tmp_path_factory.mktemp("empty"))
    write_empty_dataset(spark, dataset_dir)
    return dataset_dir


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def message_lake(spark, tmp_path):
    return MessageLake(spark, str(tmp_path / "messages"))


@pytest.fixture
def media_lake(spark, tmp_path):
    return MediaLake(spark, str(tmp_path / "media"))


@pytest.fixture(autouse=True)
def own_scratch_space(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(spark, request):
    """Run a test twice: once with default settings and once forcing the large-data code paths."""
    with large_data_paths(spark) if request.param == "large" else nullcontext():
        yield
