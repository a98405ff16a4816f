import os
from pathlib import Path

import pytest

from slopewise.session import build_session
from tests.support import odd_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001",
        help="the subfolder of TEST_DATA_DIR that the jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Small test tables do not benefit from large memory pages.
        "spark.buffer.pageSize": "1m",
        # A large UTC offset and daylight saving expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def given_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["given_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_after(monkeypatch):
    """Patch a method to raise after its nth call completes, simulating a job crash at that point."""

    def inject_failure(owner, method, call):
        original, calls = getattr(owner, method), []

        def wrapper(*args):
            original(*args)
            calls.append(args)
            if len(calls) == call:
                raise RuntimeError("stopped by the test")

        monkeypatch.setattr(owner, method, wrapper)
        return calls

    return inject_failure
