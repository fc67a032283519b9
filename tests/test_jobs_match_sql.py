"""Test that jobs match their reference SQL, where available, and that every job handles empty tables."""

from tests.cases import parametrize_jobs
from tests.comparison import assert_same_rows, run_sql
from tidegauge.plans.catalog import JOBS
from tidegauge.plans.expected import expected_sql, has_expected_sql

JOBS_WITH_SQL = [name for name in JOBS if has_expected_sql(name)]
METRIC_POINT_JOBS = [
    name
    for name in JOBS_WITH_SQL
    if "point_id" in expected_sql(name) or "metric_points" in expected_sql(name)
]


@parametrize_jobs(JOBS_WITH_SQL, "sample odd")
def test_job_matches_reference_sql(run, job):
    assert_same_rows(run.table, run_sql(expected_sql(job), run.data_dir))


@parametrize_jobs(METRIC_POINT_JOBS, "cramped")
def test_blockwise_processing_and_shuffle_joins_preserve_results(run, job):
    assert_same_rows(run.table, run_sql(expected_sql(job), run.data_dir))


@parametrize_jobs(list(JOBS), "odd")
def test_job_returns_rows_for_edge_case_tables(run):
    assert len(run.table) > 0


@parametrize_jobs(list(JOBS), "empty")
def test_job_returns_no_rows_for_empty_tables(run):
    assert len(run.table) == 0
