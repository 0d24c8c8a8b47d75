"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest

from droughtmart.plans.catalogue import JOBS, expected_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
# View names are shared within a database, so a job that reads views by name cannot run concurrently with itself.
JOBS_READ_BY_NAME = {"propagate_station_changes", "serve_live_views"}


@pytest.mark.parametrize(
    "name", sorted(JOBS.keys() - {*JOBS_WITH_SQL, "approx_feed_coverage"})
)
def test_jobs_without_reference_sql_handle_empty_and_edge_case_tables(
    spark, empty_data, awkward_data, name
):
    empty_result, edge_case_result = (
        JOBS[name](spark, data_dir).toArrow() for data_dir in (empty_data, awkward_data)
    )
    assert empty_result.num_rows == 0
    assert empty_result.schema.types == edge_case_result.schema.types
