"""Tests that jobs match their SQL specifications, where defined, and handle empty feeds."""

import pytest

from tests.comparison import assert_matches_sql
from wardhouse import catalog, specifications

JOBS_WITH_SQL_SPECS = [
    name for name in catalog.jobs() if name in specifications.statements()
]

# Expected row counts for jobs that return rows even when the feeds are empty.
FIXED_ROW_COUNTS = {
    "full_refresh": 23,
    "enforce_feed_contracts": 12,
    "build_warehouse": 12,
    "resume_stopped_build": 9,
    "stage_all_feeds": 4,
    "feed_column_profile": 23,
    "dim_date": 1,
    "dim_location": 1,
    "dim_indicator": 1,
    "gated_publish": 2,
    "star_invariants": 9,
    "quality_defect_drill": 11,
    "publish_report": 4,
    "report_headline": 2,
}
METADATA_DRIVEN_JOBS = {
    "validate_quality_suite",
    "run_quality_suite",
    "run_feed_checks",
    "data_dictionary",
    "documentation_drift",
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL_SPECS)
def test_job_matches_its_specification(outputs, folders, job, dataset):
    assert_matches_sql(outputs.table(job, dataset), job, folders[dataset])


@pytest.mark.parametrize(
    "job", [name for name in catalog.jobs() if name not in METADATA_DRIVEN_JOBS]
)
@pytest.mark.parametrize("dataset", ["empty"])
def test_job_runs_on_empty_tables(outputs, job, dataset):
    assert outputs.table(job, dataset).num_rows == FIXED_ROW_COUNTS.get(job, 0)
