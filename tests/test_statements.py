"""Verify that each job with a SQL equivalent returns the same rows as its query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from demarca.cli import jobs
from demarca.statements import get_job_sql
from tests.support import assert_rows_equal, collect_rows, query_relation

SQL_JOBS = {name: job for name, job in jobs().items() if get_job_sql(job)}
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future of each selected job's rows, keyed by job name.

    Jobs run concurrently because a single small job would leave cores idle.
    """

    def run_job(name: str) -> list[dict]:
        return collect_rows(SQL_JOBS[name](spark, data_dir))

    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_jobs = sorted({item.callspec.params["name"] for item in test_items})
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_output_matches_sql(results, data_dir, name):
    expected = query_relation(data_dir, name)
    assert expected, "the tables should give the job something to find"
    assert_rows_equal(results[name].result(), expected)
