"""Tests that the ordering operators match standard window functions on skewed data."""

from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, spark_partition_id

from riskstream.operators.ordering import (
    exact_medians,
    top_per_group,
    with_previous,
    with_running_totals,
)
from tests.brute_force import group_by_batch
from tests.support import spark_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return skewed data with a hot key, a null key, many single-row keys and some null values."""
    return spark.range(0, 3_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 10 < 7 THEN -1 WHEN id % 10 = 9 THEN id END AS team",
        "if(id % 13 = 0, NULL, id * 7919 % 101) AS points",
    )


def test_running_totals(rows):
    team_window = Window.partitionBy("team")
    expected = rows.withColumns(
        {
            "running_points": F.sum("points").over(team_window.orderBy(desc("id"))),
            "total_points": F.sum("points").over(team_window),
        }
    )

    actual = with_running_totals(rows, ["team"], [desc("id")], ["points"])

    assert spark_rows(actual, "id") == spark_rows(expected, "id")


def test_hot_key_is_spread_across_partitions(rows):
    totals_df = with_running_totals(rows, ["team"], ["id"], ["points"])
    results = spark_rows(totals_df.withColumn("task", spark_partition_id()))
    assert len({row["task"] for row in results if row["team"] == -1}) > 2


def test_with_previous_matches_lag_across_range_boundaries(rows):
    previous = lag("points").over(Window.partitionBy("team").orderBy("id"))
    expected = rows.withColumn("previous_points", previous)

    actual = with_previous(rows, ["team"], "id", ["points"])

    assert spark_rows(actual, "id") == spark_rows(expected, "id")


def test_medians_are_exact_beyond_sketch_accuracy_and_double_precision(spark):
    df = spark.range(0, 60_000, numPartitions=5).selectExpr(
        "if(id < 12, id DIV 5, 10 + id % 3) AS team",
        """CASE id % 3 WHEN 0 THEN xxhash64(id) WHEN 1 THEN 9223372036854775807 - id
                       ELSE nullif(id % 5, 0) * 5000 END AS points""",
    )
    rows_by_team = group_by_batch(spark_rows(df.dropna()), "team")

    medians = dict(exact_medians(df, ["team"], "points").collect())

    assert medians == {
        team: median_low(r["points"] for r in group)
        for team, group in rows_by_team.items()
    }


def test_top_per_group_matches_row_number(rows):
    order_by = [desc("points"), "id"]
    row_number = F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    expected = rows.withColumn("place", row_number).filter("place <= 5")

    actual = top_per_group(rows, ["team"], order_by, k=5, rank="place")

    assert spark_rows(actual, "id") == spark_rows(expected, "id")
