"""Test that models train and score the same with table-backed and in-memory vocabularies."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import size

from riskstream.learning.converged import retrain
from riskstream.learning.gradient import GradientSteps
from riskstream.learning.sgd import OnePassSgd
from riskstream.learning.trainer import IncrementalTrainer
from riskstream.loans import FEATURES, INTENT
from riskstream.models import FeatureSpec, Model
from riskstream.operators import features, lookups
from riskstream.operators.scoring import explain_defaults, score
from riskstream.sources.model_store import ModelStore
from tests.awkward_tables import make_clean_records
from tests.support import assert_same_rows, records_table, spark_rows


@pytest.mark.parametrize(
    "solver", [GradientSteps(n_steps=2), OnePassSgd(n_shards=1, min_rows=999)]
)
def test_lookup_tables_preserve_active_and_inactive_weights(
    spark, tmp_path, monkeypatch, solver
):
    # The second batch exceeds the in-memory limit only with the first batch's inactive categories.
    intents = [range(6), range(4, 10), range(2, 30)]
    rows = [
        row
        | {"batch_id": i % 3, INTENT: str(intents[i % 3][i // 3 % len(intents[i % 3])])}
        for i, row in enumerate(make_clean_records(300))
    ]
    records = records_table(spark, rows)

    def train_and_score(name: str) -> list[list[dict]]:
        store = ModelStore(spark, f"{tmp_path}/{name}")
        model = IncrementalTrainer(
            store, FEATURES, solver, refit_features=True
        ).backfill(records)
        assert model.is_wide == (name == "wide")
        return [
            spark_rows(
                store.history().select("model_id", "n_correct", "weights", "intercept")
            ),
            spark_rows(
                score(records, FEATURES, model).select("record_id", "margin").dropna()
            ),
            spark_rows(
                explain_defaults(records, FEATURES, model, 1).drop(*records.columns)
            ),
        ]

    in_memory_results = train_and_score("listed")
    monkeypatch.setattr(features, "MAX_LISTED_VALUES", 14)

    for actual, expected in zip(train_and_score("wide"), in_memory_results):
        assert_same_rows(actual, expected)
    assert len(in_memory_results[1]) == len(rows)


def test_retraining_with_lookup_tables_gives_same_margins(spark, tmp_path, monkeypatch):
    records = records_table(spark, make_clean_records(200)).fillna(0)
    store = ModelStore(spark, str(tmp_path))

    def retrain_and_score() -> list[dict]:
        retrain(records, FEATURES, store)
        return spark_rows(
            score(records, FEATURES, store.load_model()).select("record_id", "margin")
        )

    in_memory_margins = retrain_and_score()
    monkeypatch.setattr(features, "MAX_LISTED_VALUES", 5)

    assert_same_rows(retrain_and_score(), in_memory_margins, tolerance=1e-3)
    assert store.load_model().is_wide


def test_high_cardinality_model_trains_saves_and_scores_without_collecting_vocabulary(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(1))
    original_collect = type(spark.range(1)).collect

    def bounded_collect(df):
        assert len(rows := original_collect(df)) <= features.MAX_LISTED_VALUES + 1
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", bounded_collect)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 2**20)
    spec = FeatureSpec(("intent",), ("amount",))
    store = ModelStore(spark, str(tmp_path))
    records = spark.range(225_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS intent",
        "id % 7 AS amount",
        "int(id % 3 = 0) AS label",
    )

    trained = IncrementalTrainer(store, spec).train(Model(), records, batch_id=0)

    scored = score(records, spec, store.load_model())
    assert store.load_model() == replace(trained, rows_seen=225_000)
    assert scored.filter("prediction = label").count() == 225_000
    assert store.history().select(size("weights")).first()[0] == 150_001
