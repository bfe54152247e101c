"""Fit logistic regression to convergence on the full dataset using MLlib."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from riskstream.functions.numbers import is_binary
from riskstream.models import (
    DEFAULT_PENALTY,
    Coefficients,
    FeatureSpec,
    FeatureState,
    Model,
)
from riskstream.operators.features import (
    fit_feature_state,
    index_and_scale_valid,
    vocabulary_sizes,
)
from riskstream.sources.model_store import ModelStore

MAX_ITERATIONS = 500

# Tight enough for individual weights to converge; the default only ensures that predictions do.
TIGHT_TOLERANCE = 1e-9

# The optimal intercept is infinite for single-class data. This substitute keeps loss below 1e-13.
_SATURATED_LOGIT = 30.0


def fit_logistic_regression(
    vectors: DataFrame, penalty: float = DEFAULT_PENALTY, tolerance: float = 1e-6
) -> Coefficients:
    """Fit coefficients on a non-empty DataFrame with a ``features`` array and a ``label``.

    The L2 penalty is applied on the features' original scale, without standardisation.
    """
    dense_df = vectors.select(array_to_vector("features").alias("features"), "label")
    weights, intercept = _minimise_objective(dense_df, penalty, tolerance)
    return Coefficients(weights.tolist(), intercept)


def fit_model(
    records: DataFrame, spec: FeatureSpec, tolerance: float = 1e-6
) -> Model | None:
    """Fit feature state on complete records, then train to convergence on the labelled subset.

    Returns None if no record is complete. Vectors are sparse, so per-row cost is independent of
    vocabulary size, but MLlib's optimiser still holds a few values per feature in one process.
    """
    feature_state = fit_feature_state(records, spec)
    if feature_state is None:
        return None
    n_used, last_batch_id = records.agg(
        count_if(spec.is_complete() & is_binary("label")), F.max("batch_id")
    ).first()
    vocab_sizes = vocabulary_sizes(spec, feature_state)
    n_one_hot = sum(vocab_sizes.values()) - len(vocab_sizes)
    weights = np.zeros(n_one_hot + len(spec.numbers))
    intercept = 0.0
    if n_used:
        vectors = _assemble_sparse_vectors(
            records.filter(is_binary("label")), spec, feature_state, vocab_sizes
        )
        weights, intercept = _minimise_objective(vectors, DEFAULT_PENALTY, tolerance)

    weights_df = None
    if feature_state.table is not None:
        arrow_weights = pa.table(
            {
                "slot": np.arange(n_one_hot, dtype=np.int32),
                "weight": weights[:n_one_hot],
            }
        )
        weights_df = records.sparkSession.createDataFrame(arrow_weights)
        weights = weights[n_one_hot:]
    coefficients = Coefficients(weights.tolist(), intercept, weights_df)
    return Model(feature_state, coefficients, batch_id=last_batch_id, rows_seen=n_used)


def retrain(records: DataFrame, spec: FeatureSpec, store: ModelStore) -> None:
    """Run :func:`fit_model` and save the model, if any, as the next version in the store."""
    if model := fit_model(records, spec):
        store.save_model(replace(model, model_id=store.load_model().model_id + 1))


def _minimise_objective(
    vectors: DataFrame, penalty: float, tolerance: float
) -> tuple[np.ndarray, float]:
    lr_model = LogisticRegression(
        regParam=penalty, standardization=False, tol=tolerance, maxIter=MAX_ITERATIONS
    ).fit(vectors)
    is_single_class = math.isinf(lr_model.intercept)
    intercept = (
        math.copysign(_SATURATED_LOGIT, lr_model.intercept)
        if is_single_class
        else lr_model.intercept
    )
    return lr_model.coefficients.toArray(), intercept


def _assemble_sparse_vectors(
    records: DataFrame,
    spec: FeatureSpec,
    state: FeatureState,
    vocab_sizes: dict[str, int],
) -> DataFrame:
    df = index_and_scale_valid(records.select(*spec.columns, "label"), spec, state)
    one_hot_cols = []
    for name in (name for name in spec.categories if vocab_sizes[name] > 1):
        # Set the cardinality in the column metadata so the encoder doesn't scan the data for it.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": vocab_sizes[name]}}
        df = df.withMetadata(f"{name}_index", metadata)
        one_hot_cols.append(f"{name}_flags")
        encoder = OneHotEncoder(inputCol=f"{name}_index", outputCol=one_hot_cols[-1])
        df = encoder.fit(df).transform(df)
    feature_cols = [*one_hot_cols, *(f"{name}_scaled" for name in spec.numbers)]
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(df)
    return assembled_df.select("features", "label")
