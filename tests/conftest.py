from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from earmark.registry import all_queries
from tests import samples

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # Query planning dominates the runtime on tiny tables; the next three settings reduce that overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("earmark tests")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="class")
def run_ahead(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[Callable[..., dict[str, Future]]]:
    """Concurrently run the queries given by the ``name`` parameter of a class's selected tests, in separate sessions.

    Queries on small tables spend most of their time waiting, so this speeds up the suite considerably.
    """
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def submit_queries(
        data_dir: str, settings: dict[str, str] | None = None
    ) -> dict[str, Future]:
        def run_query(name: str) -> pa.Table:
            session = spark.newSession()
            for key, value in (settings or {}).items():
                session.conf.set(key, value)
            return all_queries()[name](session, data_dir).toArrow()

        return {name: pool.submit(run_query, name) for name in query_names}

    pool = ThreadPoolExecutor(4)
    yield submit_queries
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure: Callable[[dict[str, str]], None]) -> None:
    """Disable automatic broadcast joins to simulate cluster-scale tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset of eleven sessions and six titles, small enough to verify by hand."""
    return samples.write_folder(
        tmp_path_factory.mktemp("tiny"), samples.TINY_SESSIONS, samples.TINY_TITLES
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset of all four input tables with nulls, duplicates, ties and malformed values."""
    return samples.write_folder(
        tmp_path_factory.mktemp("messy"), **samples.messy_tables(seed=7)
    )
