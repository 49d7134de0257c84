from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import factory

# Without its native library, Hadoop spawns a process for every local file that it creates.
JAVA_OPTIONS = [
    "-XX:+UseParallelGC",
    "-XX:ReservedCodeCacheSize=512m",
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.extraJavaOptions", " ".join(JAVA_OPTIONS))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.shuffle.partitions", "3")
        # AQE would otherwise coalesce tiny inputs into one partition and hide bugs at partition boundaries.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def side_by_side(request: pytest.FixtureRequest) -> Callable[..., dict[str, Future]]:
    """Run a task concurrently for each selected ``name`` of a test, since one small query leaves most cores idle."""

    def run_concurrently(
        test_func: Callable, task: Callable[[str], object]
    ) -> dict[str, Future]:
        names = {
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test_func
        }
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(task, name) for name in sorted(names)}

    return run_concurrently


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root: Path) -> str:
    """Return the path to a small dataset of typical records."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an edge-case dataset with nulls, ties, duplicates and unusual strings.

    The data is skewed: one machine-product pair has about a third of the runs.
    """
    return factory.write_data(
        tmp_path_factory.mktemp("awkward"), **factory.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset whose tables are all empty."""
    return factory.write_data(tmp_path_factory.mktemp("empty"))
