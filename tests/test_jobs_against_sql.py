"""Test that every job with an exact result matches its reference SQL statement."""

import pytest

from airledger.plans import steps
from airledger.plans.catalog import JOBS
from airledger.plans.statements import has_statement
from tests.checks import assert_same_rows, settings, run_statement

EXACT_JOBS = [name for name in JOBS if has_statement(name)]
FULL_JOBS = [name for name, job in JOBS.items() if job.__module__ != steps.__name__]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_matches_sql_on_edge_case_data_in_dst_time_zone(spark, awkward_dir, name):
    expected = run_statement(name, awkward_dir)
    assert expected.num_rows > 0
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", [name for name in FULL_JOBS if name in EXACT_JOBS])
def test_matches_sql_on_realistic_data(spark, sample_dir, name):
    assert_same_rows(JOBS[name](spark, sample_dir), run_statement(name, sample_dir))


@pytest.mark.parametrize(
    "name", [name for name in FULL_JOBS if name != "ingest_csv_tables"]
)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in EXACT_JOBS:
        assert_same_rows(result_df, run_statement(name, empty_dir))
    else:
        assert result_df.collect() == []
