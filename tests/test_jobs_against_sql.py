"""Test every job that has reference SQL against the result of that query in DuckDB."""

import pytest

from riskstream.plans import JOBS
from tests.support import assert_same_rows, duckdb_rows, spark_rows, get_reference_sql


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = spark_rows(JOBS[name](spark, data_dir))
    assert_same_rows(actual, duckdb_rows(data_dir, get_reference_sql(name)))
