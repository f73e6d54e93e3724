"""Check that every job with a reference SQL query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from curbscore import Outputs
from curbscore.jobs import JOBS
from curbscore.sql_checks import list_checked_jobs
from tests.support import EVENING, MORNING, assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if name in list_checked_jobs()]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, tmp_path_factory):
    """Yield futures keyed by job name. Jobs run concurrently because small ones leave cores idle."""
    output_root = tmp_path_factory.mktemp("results")

    def run_job(name):
        parameters = inspect.signature(JOBS[name]).parameters
        clock = EVENING if name == "demand_run_restart" else MORNING
        kwargs = {"clock": clock} if "clock" in parameters else {}
        if "output" in parameters:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
            kwargs["output"] = Outputs(spark, output_root / name, database=name)
        return JOBS[name](spark, folder, **kwargs).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in JOBS_WITH_SQL}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(name, folder, results):
    assert_matches_sql(results[name].result(), name, folder)
