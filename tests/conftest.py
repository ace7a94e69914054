"""Fixtures: a shared Spark session, the sample extracts, and a fresh warehouse per test."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_extract
from tillhouse.session import build_session
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    # A time zone with a half-hour offset and DST exposes any result that depends on the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """Return the path of an extract large enough for testing estimates and models."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(samples, tmp_path_factory) -> str:
    """Copy the smallest extract with edge-case rows added to every table, and return its path."""
    return write_extract(
        tmp_path_factory.mktemp("messy"), base=samples / "sf0.001", **EDGE_CASE_ROWS
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture(scope="module")
def outcomes(request, spark, job_dir):
    """Run each selected test's ``job`` on its module's ``job_dir``, and yield the futures keyed by job.

    On small data, query planning dominates the runtime, so running a few jobs concurrently saves minutes.
    """

    def run_job(job):
        return materialize(job(spark.newSession(), job_dir))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "job" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            test.callspec.params["job"]: pool.submit(
                run_job, test.callspec.params["job"]
            )
            for test in tests
        }
        pool.shutdown(cancel_futures=True)
