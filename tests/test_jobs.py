"""Compare each job's output with its reference SQL query, where one exists."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from tenantsync.jobs.registry import all_jobs
from tests.helpers import as_if_large, assert_matches_sql, collect_multiset


def get_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS = {name: job for name, job in all_jobs().items() if get_job_sql(job)}


@pytest.fixture(scope="module", params=["generated", "awkward"])
def results(request, spark, data_root, awkward_dir):
    """Run the selected jobs concurrently. The edge-case dataset also exercises the large-data code paths."""
    data_dir = awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.columns, collect_multiset(df), data_dir

    with (
        as_if_large() if request.param == "awkward" else nullcontext()
    ), ThreadPoolExecutor(5) as pool:
        return {
            case["name"]: pool.submit(run_job, case["name"])
            for case in selected_cases
            if case["results"] == request.param
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name):
    assert_matches_sql(*results[name].result(), get_job_sql(JOBS[name]))
