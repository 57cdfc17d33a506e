import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duewatch.operators.hot_keys import SLICE_ROWS_SETTING
from duewatch.operators.sizing import SMALL_BYTES_SETTING
from duewatch.session import build_session, settings
from tests.awkward_bank import generate_edge_case_tables
from tests.support import write_tables

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths, with tiny hot-key slices and a session time zone that observes DST."""
    overrides = {
        SMALL_BYTES_SETTING: "0",
        SLICE_ROWS_SETTING: "16",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def finished_cases() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def together(
    request: pytest.FixtureRequest, finished_cases: dict
) -> Callable[[Callable[[str], None], str], None]:
    """Run `check` concurrently for all selected cases of a test parametrized by job `name`.

    Jobs on tiny tables are dominated by single-threaded query planning, so running them concurrently is much faster.
    Each case still passes or fails independently.
    """

    def run_case(check: Callable[[str], None], name: str) -> None:
        test_func = request.function
        if test_func not in finished_cases:
            job_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                finished_cases[test_func] = {
                    job_name: pool.submit(check, job_name) for job_name in job_names
                }
        finished_cases[test_func][name].result()

    return run_case
