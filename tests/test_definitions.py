"""Check that each job with a SQL definition matches it on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from pricewright import definitions
from pricewright.catalog import jobs
from pricewright.operators.running import DEFAULT_MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING
from pricewright.sources.scratch import scratch_scope
from tests.building import write_tables
from tests.comparing import assert_same_rows, run_reference_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in jobs().items() if name in definitions.names()
}
CASES = [
    (name, data)
    for name in JOBS_WITH_REFERENCE_SQL
    for data in ("ordinary", "awkward", "empty")
]
# These two jobs raise on empty input, which is tested separately.
CASES.remove(("training_sets", "empty"))
CASES.remove(("build_features_from_files", "empty"))


@pytest.fixture(scope="module")
def results(request, spark, small_data, awkward_data, tmp_path_factory):
    """Yield futures for the selected cases, run concurrently because each mostly waits on Spark query planning."""
    data_dirs = {
        "ordinary": small_data,
        "awkward": awkward_data,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    # The edge-case dataset exercises hot-key splitting; the other two exercise the unsplit code paths.
    unsplit_session = spark.newSession()
    unsplit_session.conf.set(MIN_SLICE_ROWS_SETTING, DEFAULT_MIN_SLICE_ROWS)

    def run_case(name: str, data: str):
        with scratch_scope():
            actual = JOBS_WITH_REFERENCE_SQL[name](
                spark if data == "awkward" else unsplit_session, data_dirs[data]
            ).toArrow()
        return actual, run_reference_sql(name, data_dirs[data])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["data"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_job_matches_reference_sql(results, name, data):
    assert_same_rows(*results[name, data].result())
