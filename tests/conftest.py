from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hiretrace.session import build_session
from tests.brute_force.web import InMemoryTables
from tests.support.odd_rows import add_site_variants, build_edge_case_folder
from tests.support.tables import DataFolder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR that jobs are compared on, together with odd rows",
    )
    parser.addoption(
        "--seed", type=int, default=1, help="the seed of the random odd rows"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The tables are tiny, so fast JIT compilation matters more than optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("hiretrace tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory, pytestconfig):
    """Write the generated tables plus handwritten edge-case rows to a temporary directory."""
    generated_dir = test_data / pytestconfig.getoption("tables")
    folder = build_edge_case_folder(pytestconfig.getoption("seed"))
    return folder.include(generated_dir).write(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def tables(data_dir):
    return InMemoryTables(data_dir)


@pytest.fixture
def shapes():
    """Return tables with one company per site variant, for a test to extend and write."""
    folder = DataFolder()
    add_site_variants(folder)
    list_flags = {"in_main_list": True, "in_early_list": True}
    folder.add(
        "job_boards", marker="quillhire.example", board="Quillhire", **list_flags
    )
    return folder


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits a task for the ``name`` of each selected test in the module.

    It returns the futures keyed by name. On tables this small, query planning dominates a job's
    runtime, so jobs benefit from running concurrently.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [
        item.callspec.params["name"]
        for item in module_items
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield lambda task: {name: pool.submit(task, name) for name in names}
    pool.shutdown(cancel_futures=True)
