import os
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pytest

from lanetally.session import build_session
from lanetally.store.tables import Store
from tests.awkward import EDGE_CASE_TABLES
from tests.builders import write_landing


@pytest.fixture(scope="session")
def spark():
    """Create a session that retries failed tasks once and uses a time zone with a DST gap."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def season_dir() -> str:
    """Return the path to the generated dataset: four months of downloads for ten districts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def side_by_side():
    """Run ``check`` for all selected cases of a parametrized test in a thread pool and wait for
    the current case. A single small query would leave most cores idle."""
    pool, futures = ThreadPoolExecutor(4), {}

    def run(request, check) -> None:
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(check, **item.callspec.params)
        futures[request.node].result()

    yield run
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def land(tmp_path):
    """Return a factory that writes per-table rows to a new landing area and returns its path."""
    counter = count()
    return lambda **tables: write_landing(
        tmp_path / f"landing-{next(counter)}", **tables
    )


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and auto-broadcast so small inputs behave like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def small_splits(spark):
    """Reduce the input split size so that a file of a few kilobytes is read by many tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
