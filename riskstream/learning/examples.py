"""Build training examples and evaluate models on them.

An *example* is a binary ``label`` plus a compact feature vector, whose positions are *slots*:

* ``flag_0``, ``flag_1``, ...: the active one-hot slot of each categorical feature, or ``NO_SLOT``;
* ``number_0``, ``number_1``, ...: the finite numeric features, which occupy the last slots.

This keeps row size and per-row solver cost independent of vocabulary size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, when

from riskstream.functions import logistic
from riskstream.functions.literals import typed_literal
from riskstream.functions.numbers import is_binary
from riskstream.functions.vectors import densify, is_finite_vector
from riskstream.models import Coefficients, Evaluation, FeatureSpec, FeatureState
from riskstream.operators.features import has_vector, look_up_and_scale
from riskstream.operators.lookups import prepare_lookup

# Sentinel for the last value of a categorical feature, which is one-hot encoded as all zeros.
NO_SLOT = -1


def examples_from_records(
    records: DataFrame, spec: FeatureSpec, state: FeatureState, keep: Sequence[str] = ()
) -> DataFrame:
    """Build examples from the records that have a feature vector and a binary label."""
    return filter_valid_examples(encode_records(records, spec, state, keep))


def filter_valid_examples(encoded_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`encode_records` to valid examples."""
    return encoded_df.filter("label IS NOT NULL")


def encode_records(
    records: DataFrame, spec: FeatureSpec, state: FeatureState, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode all records in the example schema, setting the label to null for invalid ones."""
    feature_exprs, slot_offset = [], "0"
    for i, name in enumerate(spec.categories):
        index_col = f"{name}_index"
        n_slots = f"{name}_size - 1"
        slot = f"if({index_col} < {n_slots}, {slot_offset} + {index_col}, {NO_SLOT})"
        feature_exprs.append(f"{slot} AS flag_{i}")
        slot_offset += f" + {n_slots}"
    feature_exprs += [
        f"{name}_scaled AS number_{i}" for i, name in enumerate(spec.numbers)
    ]
    label = when(has_vector(spec) & is_binary("label"), col("label"))
    indexed_df = look_up_and_scale(records, spec, state).withColumn("label", label)
    return indexed_df.selectExpr(*keep, "label", *feature_exprs)


def examples_from_vectors(df: DataFrame, n_features: int) -> DataFrame:
    """Replace the ``features`` array with one column per element, keeping the other columns."""
    numeric_exprs = (
        f"get(features, {slot}) AS number_{slot}" for slot in range(n_features)
    )
    return df.selectExpr("* EXCEPT (features)", *numeric_exprs)


def expand_vectors(df: DataFrame, n_features: int) -> DataFrame:
    """Convert stored sparse or dense vectors to a ``features`` array and add ``is_usable``."""
    # Use a generator so that a downstream filter on ``is_usable`` doesn't recompute each vector.
    features = explode(
        array(densify("vec_size", "vec_indices", "vec_values", n_features))
    )
    return (
        df.withColumn("features", features)
        .withColumn(
            "is_usable", is_finite_vector("features", n_features) & is_binary("label")
        )
        .drop("vec_size", "vec_indices", "vec_values")
    )


def flag_columns(examples: DataFrame) -> list[str]:
    """Return the categorical (``flag_*``) feature column names."""
    return [name for name in examples.columns if name.startswith("flag_")]


def number_columns(examples: DataFrame) -> list[str]:
    """Return the numeric (``number_*``) feature column names, in slot order."""
    return [name for name in examples.columns if name.startswith("number_")]


def with_flag_weights(examples: DataFrame, model: Coefficients) -> DataFrame:
    """Join in categorical weights as ``weight_of_<flag>`` if the model has a weights table."""
    if model.table is None:
        return examples
    weights_df, join_fn = prepare_lookup(model.table)
    for flag_col in flag_columns(examples):
        lookup_df = weights_df.selectExpr(
            "slot AS _key", f"weight AS weight_of_{flag_col}"
        )
        examples = join_fn(examples, lookup_df, col(flag_col)).fillna(
            {f"weight_of_{flag_col}": 0.0}
        )
    return examples


def with_margins(examples: DataFrame, candidates: Sequence[Coefficients]) -> DataFrame:
    """Return one row per example and model, with the model index (``candidate``) and ``margin``.

    Weights are passed through a generator instead of being inlined as constants, so the generated
    code is identical across solver steps and is compiled only once. A wide (table-backed) model
    must be the only candidate.
    """
    numeric_cols = number_columns(examples)
    if any(model.table is not None for model in candidates):
        (wide_model,) = candidates
        examples = with_flag_weights(examples, wide_model)
        terms = [f"weight_of_{name}" for name in flag_columns(examples)]
    else:
        terms = [
            f"coalesce(get(weights, {name}), 0D)" for name in flag_columns(examples)
        ]
    terms += [
        f"element_at(weights, {negative_index}) * {name}"
        for negative_index, name in enumerate(numeric_cols, start=-len(numeric_cols))
    ]
    models = typed_literal(
        [
            {"candidate": i, "weights": model.weights, "intercept": model.intercept}
            for i, model in enumerate(candidates)
        ],
        "array<struct<candidate: int, weights: array<double>, intercept: double>>",
    )
    exploded_df = examples.select("*", inline(models))
    return exploded_df.selectExpr("*", f"intercept + {' + '.join(terms)} AS margin")


def aggregate_per_candidate(
    df: DataFrame, n_candidates: int, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate :func:`with_margins` output by candidate, skipping that key for a single model."""
    if n_candidates > 1:
        return df.groupBy("candidate", *group_cols).agg(*aggregates)
    return df.groupBy(*group_cols).agg(expr("0 AS candidate"), *aggregates)


def evaluate(
    examples: DataFrame, candidates: Sequence[Coefficients]
) -> list[Evaluation]:
    """Evaluate all candidate models in a single pass."""
    metrics_df = aggregate_per_candidate(
        with_margins(examples, candidates),
        len(candidates),
        [],
        expr("count(*)"),
        expr("count_if(int(margin > 0) = label)"),
        F.sum(logistic.log_loss("margin", "label")),
    )
    evaluations = {
        i: Evaluation(*metrics) for i, *metrics in metrics_df.collect() if metrics[0]
    }
    return [evaluations.get(i, Evaluation()) for i in range(len(candidates))]
