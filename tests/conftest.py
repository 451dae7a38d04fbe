import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from gaugeloom.session import (
    MAX_BATCH_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    build_local_session,
    configure_session,
)
from gaugeloom.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables, write_table

pytest.register_assert_rewrite("tests.comparison", "tests.expectations")


@pytest.fixture(scope="session")
def spark():
    session = build_local_session("gaugeloom-tests")
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_as_if_large(spark):
    """Return a session with thresholds low enough for small inputs to exercise the large-data code paths."""
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_ROWS_SETTING, "25")
    session.conf.set(MAX_BATCH_ROWS_SETTING, "300")
    return session


@pytest.fixture(params=["spark", "spark_as_if_large"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits ``run_case(case)`` for the module's selected cases and returns the futures.

    Small queries spend most of their time in planning, so running them concurrently speeds up the suite.
    """
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        item.callspec.params["case"]
        for item in module_tests
        if "case" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield lambda run_case: {case: pool.submit(run_case, case) for case in cases}
        pool.shutdown(cancel_futures=True)
