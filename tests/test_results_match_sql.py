"""Tests that each job with an exact, deterministic result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.exact_jobs import REFERENCE_SQL_BY_JOB
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

parametrize_exact_jobs = pytest.mark.parametrize(
    "job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__
)


def run_selected_comparisons(request, spark, tables):
    """Run the comparisons for selected tests that use the calling fixture and return completed futures by job.

    The comparisons run concurrently because small jobs leave cores idle.
    """

    def compare(job):
        assert_matches_sql(job(spark, tables), REFERENCE_SQL_BY_JOB[job], tables)

    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(compare, job)
            for job in (test.callspec.params["job"] for test in selected)
        }


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, sample_tables):
    return run_selected_comparisons(request, spark, sample_tables)


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_tables):
    with settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_comparisons(request, spark, awkward_tables)


@parametrize_exact_jobs
def test_matches_sql_on_sample_tables(sample_comparisons, job):
    sample_comparisons[job].result()


@parametrize_exact_jobs
def test_matches_sql_on_edge_cases_with_large_data_settings(awkward_comparisons, job):
    awkward_comparisons[job].result()
