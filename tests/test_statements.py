"""Test that each job with a DuckDB SQL statement returns the same rows as that statement."""

import pytest

from orderloom.jobs import find_jobs
from orderloom.session import configured
from orderloom.sql import build_statement, statement_names
from tests.comparison import assert_matches_sql

JOBS = find_jobs()


@pytest.mark.parametrize("name", [name for name in statement_names() if name in JOBS])
def test_job_matches_duckdb_statement(spark, many_partitions, odd_data, name):
    # A time zone with DST and a half-hour offset exposes any dependence on the session time zone.
    with configured(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(JOBS[name](spark, odd_data), build_statement(name), odd_data)
