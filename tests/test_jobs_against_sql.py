"""Compare each job that has a reference SQL query with that query's result in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulstats.cli import iter_jobs
from tests.support import assert_same_table, run_sql


def get_job_sql(job) -> str | None:
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because jobs on tiny tables mostly wait."""

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", [job for job in iter_jobs() if get_job_sql(job)])
def test_job_matches_reference_sql(request, results, job, tables):
    assert_same_table(
        results[job, tables].result(),
        run_sql(request.getfixturevalue(tables), get_job_sql(job)),
    )
