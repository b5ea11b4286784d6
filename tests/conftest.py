import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from watchlist_spark.session import start_session
from watchlist_spark.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the JVM's optimising compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def finished_checks() -> dict[pytest.Item, Future]:
    return {}


@pytest.fixture
def side_by_side(request, spark, finished_checks):
    """Run ``check(session, **parameters)`` concurrently for the cases of a parametrized test.

    Small queries use only one core, so the first case runs the check for all selected cases in a
    thread pool, each in a separate Spark session. Every case then reports its cached result.
    """

    def run_check(check) -> None:
        if request.node not in finished_checks:
            with ThreadPoolExecutor(4) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        finished_checks[item] = pool.submit(
                            check, spark.newSession(), **item.callspec.params
                        )
        finished_checks[request.node].result()

    return run_check
