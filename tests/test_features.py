"""Test feature encoding against an MLlib pipeline and on high-cardinality categorical columns."""

import random
import statistics

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from riskstream.loans import FEATURES, INTENT
from riskstream.models import FeatureSpec
from riskstream.operators import features
from riskstream.operators.vocabularies import MAX_INLINE_VALUES
from riskstream.sources.tables import create_small_dataframe
from tests import brute_force
from tests.awkward_tables import make_clean_records
from tests.support import assert_same_rows, records_table, spark_rows


def test_feature_vectors_match_mllib(spark):
    rng = random.Random(1)
    rows = make_clean_records(60)
    for row in rows[:25]:
        row[rng.choice(FEATURES.categories)] = None
    records = records_table(spark, rows)
    index_columns = {name: f"index_{name}" for name in FEATURES.categories}
    one_hot_columns = [f"flags_{name}" for name in index_columns]
    stages = [
        *(
            StringIndexer(inputCol=c, outputCol=i, handleInvalid="skip")
            for c, i in index_columns.items()
        ),
        OneHotEncoder(
            inputCols=list(index_columns.values()), outputCols=one_hot_columns
        ),
        VectorAssembler(inputCols=list(FEATURES.numbers), outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scores", withMean=True),
        VectorAssembler(inputCols=[*one_hot_columns, "scores"], outputCol="vector"),
    ]
    expected = Pipeline(stages=stages).fit(records).transform(records)

    assert_same_rows(
        spark_rows(
            features.fit_and_encode(records, FEATURES).select("record_id", "features")
        ),
        spark_rows(
            expected.select("record_id", vector_to_array("vector").alias("features"))
        ),
    )


def test_null_category_excludes_row_from_later_vocabularies(spark):
    pairs = ["bx", "b-", "b-", "ax", "ay", "cy", "cy", "-x", "-x"]
    rows = [
        (*(None if value == "-" else value for value in pair), 5.0) for pair in pairs
    ]
    records = create_small_dataframe(
        spark, rows, "kind string, grade string, amount double"
    )

    state = features.fit_feature_state(
        records, FeatureSpec(("kind", "grade"), ("amount",))
    )

    assert state.vocabularies == [["b", "a", "c"], ["y", "x"]]
    assert (state.means, state.stddevs, state.width) == ([5.0], [0.0], 4)


@pytest.mark.parametrize("as_tables", [True, False])
def test_large_vocabulary_join_matches_brute_force(spark, as_tables):
    rows = make_clean_records(400)
    for i, row in enumerate(rows):
        row[INTENT] = f"intent {i % (MAX_INLINE_VALUES + 10)}"
    records = records_table(spark, rows)
    fitted = brute_force.fit(rows)

    if as_tables:
        encoded = features.fit_and_encode(records, FEATURES)
    else:
        encoded = features.encode(
            records, FEATURES, features.fit_feature_state(records, FEATURES)
        )

    assert_same_rows(
        spark_rows(encoded.select("record_id", "features")),
        [
            {"record_id": row["record_id"], "features": fitted.vector(row)}
            for row in rows
        ],
    )


def test_standardize_does_not_overflow_on_large_values(spark):
    rows = [("a", 1.7e308), ("a", 1.7e308), ("a", -1e308), ("a", 0.0)]
    records = create_small_dataframe(spark, rows, "kind string, amount double")

    scaled = features.standardize(records, FeatureSpec(("kind",), ("amount",)))

    downscaled = [amount / 1e308 for _, amount in rows]
    expected = [
        (amount - statistics.mean(downscaled)) / statistics.stdev(downscaled)
        for amount in downscaled
    ]
    assert [row.amount_scaled for row in scaled.collect()] == pytest.approx(expected)
