"""Test helpers for querying expected results in DuckDB and comparing rows regardless of order."""

import importlib
import importlib.util
import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskstream.plans import JOBS
from riskstream.sources.tables import APPLICATIONS, create_small_dataframe


def get_reference_sql(job_name: str) -> str | None:
    """Return the job's reference query from its sibling ``_sql`` module, or None if absent."""
    module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), job_name.upper(), None)


def records_table(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Create a DataFrame with the ``APPLICATIONS`` schema, filling missing fields with null."""
    columns = [column.split()[0] for column in APPLICATIONS.schema.split(",")]
    rows = [tuple(map(record.get, columns)) for record in records]
    return create_small_dataframe(spark, rows, APPLICATIONS.schema)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def duckdb_table(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(data_dir: str, sql: str) -> list[dict]:
    return _to_naive_rows(duckdb_table(data_dir, sql))


def spark_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dicts sorted by ``sort_columns``, with timestamps as naive UTC datetimes."""
    return sorted(
        _to_naive_rows(df.toArrow()),
        key=lambda row: [row[name] for name in sort_columns],
    )


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in expected_row.items():
            if actual_row[name] != value:
                approx_value = pytest.approx(
                    value, rel=tolerance, abs=tolerance, nan_ok=True
                )
                assert (
                    isinstance(value, float | list) and actual_row[name] == approx_value
                ), (name, actual_row, expected_row)


def assert_within_chance(proportion: float, probability: float, n: int) -> None:
    """Assert a proportion of ``n`` independent trials is within 5 standard errors of ``probability``."""
    assert abs(proportion - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / n
    )


def visible_files(directory: Path) -> list[str]:
    """List files recursively, skipping the ``.`` and ``_`` prefixed paths that Spark ignores."""
    paths = (
        path.relative_to(directory) for path in directory.rglob("*") if path.is_file()
    )
    return sorted(
        str(path) for path in paths if not any(part[0] in "._" for part in path.parts)
    )


def _to_naive_rows(table: pa.Table) -> list[dict]:
    naive_fields = (
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return table.cast(pa.schema(naive_fields)).to_pylist()


def _row_sort_key(row: dict) -> list[str]:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values + [
        f"{value:.5g}" for value in row.values() if isinstance(value, float)
    ]
