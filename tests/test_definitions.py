"""Test that every job with a reference SQL query returns the same rows as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, run_sql
from zonelab.jobs import JOBS
from zonelab.plain_sql import defined_results, build_standalone_sql

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in defined_results()]


@pytest.fixture(
    scope="module", params=["sample_dir", "town_dir", "sparse_dir", "empty_dir"]
)
def outcomes(request, spark) -> Iterator[dict[str, Future]]:
    """Yield an (actual, expected) future per selected job. Jobs are small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run(job: str):
        return JOBS[job](spark, data_dir).toArrow(), run_sql(
            data_dir, build_standalone_sql(job)
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_jobs = [case["job"] for case in cases if case["outcomes"] == request.param]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {job: pool.submit(run, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(outcomes, job):
    assert_same_rows(*outcomes[job].result())
