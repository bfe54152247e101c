"""Table-backed models for categorical features too high in cardinality for one process.

Vocabularies, one-hot weights and the effects of inactive categories are stored as DataFrames. Each
function here is the join-based equivalent of a list operation on :class:`~riskstream.models.Model`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskstream.functions.literals import typed_literal
from riskstream.models import (
    Coefficients,
    FeatureSpec,
    FeatureState,
    Model,
    Vocabularies,
)
from riskstream.operators import features as fitting
from riskstream.operators.scoring import effects_table
from riskstream.sources.files import materialize


def refit(
    model: Model,
    records: DataFrame,
    spec: FeatureSpec,
    vocabularies: Vocabularies | None = None,
) -> Model | None:
    """Refit the features and remap the model to them. Return None if no record is complete.

    The model becomes table-backed when its active and inactive values exceed the in-memory limit.
    """
    state = fitting.fit_feature_state(records, spec, vocabularies)
    if state is None:
        return None
    if state.table is None:
        if not model.is_wide:
            local_model = model.with_features(state)
            if sum(map(len, local_model.known_effects())) <= fitting.MAX_LISTED_VALUES:
                return local_model
        state = fitting.to_table_backed_state(records.sparkSession, spec, state)
    return _apply_feature_state(records.sparkSession, model, spec, state)


def apply_weight_updates(
    weights: DataFrame, decay: float, deltas: DataFrame
) -> DataFrame:
    """Multiply each slot's ``weight`` by ``decay`` and add its ``change``, if any."""
    updated = decay * col("weight") + coalesce("change", lit(0.0))
    return materialize(
        weights.join(deltas, "slot", "left").select("slot", updated.alias("weight"))
    )


def _apply_feature_state(
    spark: SparkSession, model: Model, spec: FeatureSpec, state: FeatureState
) -> Model:
    known_effects = effects_table(spark, model, spec)
    effects = materialize(
        state.table.join(known_effects, ["field_name", "category"], "full").fillna(
            {"effect": 0.0}
        )
    )
    reference_categories = effects.filter("category_index = n_categories - 1")
    baselines = dict(reference_categories.select("field_name", "effect").collect())
    baseline = typed_literal(baselines, "map<string, double>")[col("field_name")]
    rebased = effects.withColumn("effect", col("effect") - baseline)
    coefficients = Coefficients(
        weights=model.number_weights() if model.features else [0.0] * len(spec.numbers),
        intercept=model.coefficients.intercept
        + sum(baselines[name] for name in spec.categories),
        table=rebased.filter("slot IS NOT NULL").selectExpr("slot", "effect AS weight"),
    )
    inactive = rebased.filter("category_index IS NULL").select(*known_effects.columns)
    return replace(
        model,
        features=state,
        coefficients=coefficients,
        resting_effects=[],
        resting_table=inactive,
    )
