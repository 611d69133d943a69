"""Tests that each job with a SQL statement returns the same result as running that statement in DuckDB."""

import pytest

from pressbox.catalog import JOBS
from pressbox.statements import get_job_sql
from tests.support import assert_job_matches_sql


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_job_sql(job)]
)
def test_job_matches_reference_sql(spark, landings, name):
    assert_job_matches_sql(spark, JOBS[name], landings)
