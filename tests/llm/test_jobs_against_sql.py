"""Test corpus jobs that have a SQL equivalent against DuckDB."""

import pytest

from riskstream.llm import jobs, jobs_sql
from tests.llm.corpus import query_rows
from tests.support import assert_same_rows, physical_plan, spark_rows


@pytest.mark.parametrize(
    ("job", "sql", "unstated"),
    [
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL, []),
        (
            jobs.quality_verdicts,
            jobs_sql.TEXT_STATISTICS_SQL,
            ["kept", "lost_share", "removed_lines"],
        ),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL, ["hit_spans"]),
    ],
    ids=["urls", "quality", "overlap"],
)
def test_job_matches_sql_and_uses_no_python_udfs(spark, corpus_dir, job, sql, unstated):
    result_df = job(spark, corpus_dir)

    assert_same_rows(spark_rows(result_df.drop(*unstated)), query_rows(corpus_dir, sql))
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
