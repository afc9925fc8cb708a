"""Test that jobs with a SQL equivalent match DuckDB's result and that jobs handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farewind.registry import JOBS
from farewind.statements import statement_files
from tests.support import assert_matches_statement

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
JOBS_WITHOUT_SQL = [
    name
    for name in JOBS
    if name not in (*JOBS_WITH_SQL, "fetch_feed_responses", "land_csv_files")
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a SQL comparison future per selected test, run concurrently because jobs on small inputs mostly wait."""

    def run_and_compare(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        assert_matches_statement(result_df, name, data_dir)
        return result_df

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_and_compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected_counts = {"fewest_legs": 1, "cheapest_routes": 1, "check_constraints": 25}
    assert JOBS[name](spark, empty_dir).count() == expected_counts.get(name, 0)
