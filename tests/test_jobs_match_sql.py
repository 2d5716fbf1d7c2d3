"""Test that every job with a reference SQL query returns the same rows as that query."""

import pytest

from kinseg.cli import JOBS
from kinseg.statements import load_statements
from tests.support import assert_same_rows, run_duckdb_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", [name for name in JOBS if name in STATEMENTS])
def test_job_matches_reference_sql(spark, tables, name):
    expected = run_duckdb_sql(tables, STATEMENTS[name])
    assert len(expected) > 0
    assert_same_rows(JOBS[name](spark, tables), expected)


@pytest.mark.parametrize(
    "name",
    [
        "books_finished_together",
        "book_recommendations",
        "child_daily_rollup_merge",
        "child_segmentation",
        "household_groups",
        "lookalike_parents",
        "parent_segment_discovery",
        "parent_segment_summary",
        "repeat_purchase_propensity",
        "rfm_scores",
        "stream_visit_sessions",
        "vector_nearest_centre",
    ],
)
def test_multi_step_jobs_return_no_rows_for_empty_logs(spark, empty_logs, name):
    assert JOBS[name](spark, empty_logs).collect() == []
