from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caregrade import build_session
from caregrade.catalog import QUERIES
from tests import example
from tests.building import write_sources
from tests.dirty import generate_dirty_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "caregrade-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def run_ahead(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[Callable[[str], dict[str, Future]]]:
    """Run the queries for a module's selected tests concurrently, as small jobs leave cores idle."""
    module_items = [item for item in request.session.items if item.path == request.path]
    query_names = [
        item.callspec.params["query"]
        for item in module_items
        if "query" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)

    def run_query(name: str, folder: str):
        return QUERIES[name](spark, folder).toArrow()

    yield lambda folder: {
        name: pool.submit(run_query, name, folder) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def example_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("example"), example.TABLES)


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("dirty"), generate_dirty_tables())


@pytest.fixture(scope="session")
def mixed_folder(tmp_path_factory: pytest.TempPathFactory, small_folder: str) -> str:
    """Return a folder containing the small sample tables combined with the dirty rows."""
    return write_sources(
        tmp_path_factory.mktemp("mixed"),
        generate_dirty_tables(),
        on_top_of=small_folder,
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"), {})


def _get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
