"""Check that each job with an SQL specification returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from strataframe.cli import discover_jobs
from strataframe.specifications import load_job_specifications
from tests.comparing import assert_tables_equal, run_sql

JOBS = discover_jobs()
SPECIFICATIONS = load_job_specifications()


@pytest.fixture(scope="module")
def results(request, spark, rough_dir):
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name):
        return JOBS[name](spark, rough_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_sql_spec(results, rough_dir, name):
    assert_tables_equal(
        results[name].result(), run_sql(SPECIFICATIONS[name], rough_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "parcels_with_sales",
        "extract_incremental_merge",
        "describe_error_by_zip",
        "value_counts",
        "density_vs_population",
        "stream_subgroup_tests",
    ],
)
def test_job_matches_sql_spec_with_salting_and_no_broadcasts(
    spark, rough_dir, as_if_large, name
):
    assert_tables_equal(
        JOBS[name](spark, rough_dir), run_sql(SPECIFICATIONS[name], rough_dir)
    )
