"""Tests for model value objects: weight remapping on vocabulary changes, and serialization."""

import itertools
import json

import pytest

from riskstream.models import Coefficients, Evaluation, FeatureSpec, FeatureState, Model


def make_feature_state(*vocabularies: str) -> FeatureState:
    return FeatureState(
        [list(values) for values in vocabularies], means=[0.0], stddevs=[1.0]
    )


def margin(model: Model, *values: str) -> float:
    effects = (lookup[value] for lookup, value in zip(model.category_effects(), values))
    return model.coefficients.intercept + sum(effects)


TRAINED_MODEL = Model(
    make_feature_state("abc", "xy"),
    Coefficients([1.0, -2.0, 0.5, 3.0], intercept=0.25),
    4,
    9,
    70,
)


def test_reordering_vocabulary_preserves_margins():
    reordered = TRAINED_MODEL.with_features(make_feature_state("cab", "yx"))

    for values in itertools.product("abc", "xy"):
        assert margin(reordered, *values) == margin(TRAINED_MODEL, *values)
    assert reordered.number_weights() == [3.0]


def test_category_missing_from_one_batch_keeps_learned_effect():
    reduced = TRAINED_MODEL.with_features(make_feature_state("b", "x"))
    restored = reduced.with_features(make_feature_state("dacb", "xy"))

    assert reduced.coefficients.weights == [3.0]
    for values in itertools.product("abc", "xy"):
        assert margin(restored, *values) == margin(TRAINED_MODEL, *values)


def test_untrained_model_starts_with_zero_coefficients():
    assert Model().with_features(
        make_feature_state("ab", "xy")
    ).coefficients == Coefficients([0.0] * 3, 0.0)


@pytest.mark.parametrize(
    "model",
    [Model(), TRAINED_MODEL, TRAINED_MODEL.with_features(make_feature_state("b", "x"))],
)
def test_model_round_trips_through_json(model):
    assert Model.from_document(json.loads(json.dumps(model.to_document()))) == model


def test_adding_evaluations_aggregates_metrics():
    total = Evaluation() + Evaluation(3, 2, 1.0) + Evaluation(1, 1, 1.0)

    assert (total.accuracy, total.log_loss) == (0.75, 0.5)
    assert (Evaluation().accuracy, Evaluation().log_loss) == (0.0, None)


@pytest.mark.parametrize("categories", [(), ("two words",), ("a.b",)])
def test_feature_spec_rejects_missing_or_invalid_column_names(categories):
    with pytest.raises(ValueError):
        FeatureSpec(categories, ("amount",))
