"""Test column expressions against their Python equivalents on edge-case inputs."""

import itertools
import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import collect_set

from riskstream.functions import draws, logistic, numbers, times, vectors
from riskstream.functions.literals import runtime_parameter
from riskstream.sources.tables import create_small_dataframe
from tests.support import spark_rows


def evaluate(spark, expression, schema: str, rows: list[tuple]) -> list:
    df = create_small_dataframe(spark, rows, schema)
    return [row["result"] for row in spark_rows(df.select(expression.alias("result")))]


def test_rounded_ratio_matches_python_round(spark):
    pairs = list(
        itertools.product(range(-300, 36_000, 50), (200, 12_000, 20_000, -40_000))
    )
    pairs += itertools.product((2**31 - 1, -(2**31), 0), (1, -1, 8, 200, 2**31 - 1))

    ratios = evaluate(spark, numbers.rounded_ratio("a", "b"), "a int, b int", pairs)

    assert ratios == [round(a / b, 2) for a, b in pairs]


def test_rounded_ratio_is_null_for_zero_denominator_or_null_input(spark):
    pairs = [(1, 0), (None, 1), (1, None)]
    assert (
        evaluate(spark, numbers.rounded_ratio("a", "b"), "a int, b int", pairs)
        == [None] * 3
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [(0.0,), (-1e308,), (None,), (math.nan,), (math.inf,), (-math.inf,)]
    assert (
        evaluate(spark, numbers.is_finite("x"), "x double", values)
        == [True] * 2 + [False] * 4
    )


def test_constant_column_has_zero_stddev_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("14.3D AS x")
    assert df.agg(numbers.safe_stddev("x")).first()[0] == 0.0


def test_iso_timestamp_has_six_or_zero_fractional_digits(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 120_000),
        datetime(1969, 12, 31, 23, 59, 59, 7),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    rows = [(timestamp.replace(tzinfo=UTC),) for timestamp in timestamps] + [(None,)]

    formatted = evaluate(spark, times.format_iso_timestamp("t"), "t timestamp", rows)

    assert formatted == [timestamp.isoformat() for timestamp in timestamps] + [None]


def test_parse_timestamp_uses_utc_unless_offset_is_given(spark):
    expected = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.12": datetime(2025, 3, 9, 2, 30, 0, 120_000),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30+05:30": datetime(2025, 3, 8, 21),
        "2025-03-09": datetime(2025, 3, 9),
    }
    invalid = [
        "2025-02-30",
        "2025-03-09T25:00:00",
        "09-03-2025",
        "2025",
        "02:30:00",
        "now",
        "",
    ]
    expected |= dict.fromkeys([*invalid, None])

    parsed = evaluate(
        spark, times.parse_timestamp("t"), "t string", [(t,) for t in expected]
    )

    assert dict(zip(expected, parsed)) == expected


def test_one_hot_drops_last_category(spark):
    rows = [(0, 3), (1, 3), (2, 3), (0, 1)]
    encoded = evaluate(spark, vectors.one_hot("i", "n"), "i int, n int", rows)
    assert encoded == [[1, 0], [0, 1], [0, 0], []]


def test_densify_handles_any_vector_size(spark):
    rows = [(3, [2], [5.0]), (4, [0, 3], [1.0, math.inf]), (2, [], []), (0, [], [])]
    rows.append((3, None, [7.0]))
    schema = "n int, at array<int>, x array<double>"

    dense = evaluate(spark, vectors.densify("n", "at", "x", usual_size=3), schema, rows)

    assert dense == [[0, 0, 5], [1, 0, 0, math.inf], [0, 0], [], [7]]


def test_log_loss_is_numerically_stable_at_extreme_margins(spark):
    rows = [(0.0, 1), (5000.0, 0), (-5000.0, 1), (5000.0, 1), (40.0, 1)]
    losses = evaluate(spark, logistic.log_loss("m", "y"), "m double, y int", rows)
    assert losses == pytest.approx([math.log(2), 5000, 5000, 0, math.exp(-40)], abs=0)


def test_runtime_parameter_preserves_special_characters(spark):
    texts = ["", "it's", 'a "b" \\', "line\nbreak\0", "${spark.master}", "\U0001f3e0"]
    assert evaluate(
        spark, runtime_parameter(texts, "array<string>"), "x int", [(1,)]
    ) == [texts]


def test_random_int_bounds_are_inclusive(spark):
    distinct_values = spark.range(500).select(
        collect_set(draws.random_int("id", "salt", -1, 2))
    )
    assert sorted(distinct_values.first()[0]) == [-1, 0, 1, 2]
