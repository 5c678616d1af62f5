"""Shared fixtures for Spark sessions and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starlode.operators.skew import SLICE_ROWS_SETTING
from starlode.session import build_session
from tests.awkward_tables import generate_edge_case_rows, write_warehouse
from tests.plan_audit import patch_write_tracking

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("starlode tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    with patch_write_tracking():
        yield session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths on small data, in a UTC+14 time zone.

    The hot-key threshold is only a few rows, and only explicitly requested broadcasts are used.
    """
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def pool():
    executor = ThreadPoolExecutor(6)
    yield executor, {}
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def ahead(request, pool):
    """Return a helper that runs all of a test's parametrized cases concurrently.

    The helper submits ``compute(**parameters)`` for every case and returns the current case's
    result. Running one small Spark job at a time would leave most cores idle.
    """
    executor, futures = pool

    def get_result(compute):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = executor.submit(compute, **case.callspec.params)
        return futures[request.node].result()

    return get_result
