import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import current_thread, main_thread

import pytest

from loanloom.session import FULL_REWRITE_MAX_ROWS, ROWS_PER_SLICE, build_session
from loanloom.storage.warehouse import Warehouse
from tests.support.compare import assert_job_matches_its_sql
from tests.support.odd_exports import write_edge_case_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session with task retries and a daylight saving time zone. Results must not depend on the time zone."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny queries run faster without the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """A session that forces large-table plans on tiny data: no broadcasts, salting, many blocks, per-part upserts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set(ROWS_PER_SLICE.name, 3)
    session.conf.set(FULL_REWRITE_MAX_ROWS.name, 0)
    return session


@pytest.fixture(scope="session")
def spark_without_broadcasts(spark):
    """A session with automatic broadcast joins disabled and otherwise default settings."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def calls_of(monkeypatch):
    """Spy on a module's function. Only main-thread calls are recorded, to exclude background ``sql_comparisons``."""

    def spy(module, name):
        calls, original = [], getattr(module, name)

        def wrapper(*args):
            if current_thread() is main_thread():
                calls.append(args)
            return original(*args)

        monkeypatch.setattr(module, name, wrapper)
        return calls

    return spy


@pytest.fixture(scope="session")
def sample_exports():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_exports(export_dir)
    return export_dir


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory):
    export_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_exports(export_dir, count=0)
    return export_dir


@pytest.fixture(params=["sample_exports", "odd_exports", "empty_exports"])
def any_exports(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session", autouse=True)
def sql_comparisons(request):
    """Compare the selected jobs with their reference SQL in the background, as other tests leave most cores idle."""
    cases = [
        item.callspec.params["sql_case"]
        for item in request.session.items
        if "sql_case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (*fixtures, name): pool.submit(
            assert_job_matches_its_sql, *map(request.getfixturevalue, fixtures), name
        )
        for *fixtures, name in cases
    }
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    """Run the tests that wait on ``sql_comparisons`` results last."""
    items.sort(key=lambda item: "sql_case" in item.fixturenames)
