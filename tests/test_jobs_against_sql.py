"""Test every job that has a reference SQL query against that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from slopewise.cli import discover_jobs
from tests.support import odd_tables
from tests.support.compare import assert_matches_sql

SQL_BY_JOB = {
    name: getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    for name, job in discover_jobs().items()
}
JOBS_WITH_SQL = [name for name, sql in SQL_BY_JOB.items() if sql]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    fact_tables = ["cohort", "api_requests", "intake_forms", "follow_ups"]
    return odd_tables.write_all(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in fact_tables}
    )


@pytest.fixture(scope="module", params=["given_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons for one dataset concurrently, since each one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(name):
        assert_matches_sql(
            discover_jobs()[name](spark, data_dir), SQL_BY_JOB[name], data_dir
        )

    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
