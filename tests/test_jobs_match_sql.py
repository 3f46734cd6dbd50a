"""Check that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ampcast.operators.slicing import SLICE_ROWS_SETTING
from tests.comparing import JOBS, assert_same_rows, run_sql, get_reference_sql

# Fleet fixture -> slice size. awkward_fleet uses small slices so windows cross many boundaries.
FLEETS = {"small_fleet": 100_000, "awkward_fleet": 25, "empty_fleet": 100_000}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected jobs concurrently to save time; yield futures keyed by (fleet, name)."""

    def run_job(name, folder, slice_rows):
        session = spark.newSession()
        session.conf.set(SLICE_ROWS_SETTING, str(slice_rows))
        return JOBS[name](session, folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for params in selected_params:
        fleet, name = params["fleet"], params["name"]
        futures[fleet, name] = pool.submit(
            run_job, name, request.getfixturevalue(fleet), FLEETS[fleet]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
@pytest.mark.parametrize("fleet", FLEETS)
def test_job_matches_reference_sql(request, results, fleet, name):
    expected = run_sql(get_reference_sql(name), request.getfixturevalue(fleet))
    assert expected.num_rows > 0 or fleet == "empty_fleet"
    assert_same_rows(results[fleet, name].result(), expected)
