"""Every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starload.catalog import jobs
from starload.plain_sql import has_statement, load_statement
from tests.comparing import assert_same_rows, run_sql

JOBS = jobs()
SQL_JOBS = [name for name in JOBS if has_statement(name)]


@pytest.fixture(scope="module", params=["awkward_dir", "small_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir):
    """Yield a future per selected job. The tables are small enough to run jobs concurrently."""
    selected_jobs = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(load_statement(name), data_dir))
