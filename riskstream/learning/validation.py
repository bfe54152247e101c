"""Holdout evaluation and cross-validation of models trained to convergence."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, struct

from riskstream.functions import logistic
from riskstream.functions.numbers import is_binary
from riskstream.learning.converged import TIGHT_TOLERANCE, fit_model
from riskstream.models import Evaluation, FeatureSpec, Model
from riskstream.operators.lookups import prepare_lookup
from riskstream.operators.scoring import score
from riskstream.sources.files import materialize
from riskstream.sources.model_store import ModelStore
from riskstream.sources.tables import create_small_dataframe


def promote_if_better(
    records: DataFrame,
    spec: FeatureSpec,
    champion: Model,
    next_id: int,
    store: ModelStore,
) -> DataFrame:
    """Train a challenger with the latest batch held out, and save it if it beats the champion.

    Promotion requires a strictly lower mean loss on the holdout records that both models can score.
    No challenger is trained unless the earlier batches have both labels. Returns one row per model.
    """
    valid_df = _filter_usable_records(records, spec)
    is_held_out = col("batch_id") == lit(valid_df.agg(F.max("batch_id")).first()[0])
    models = [champion]
    if _has_both_labels(train_df := valid_df.filter(~is_held_out)):
        models.append(
            replace(fit_model(train_df, spec, TIGHT_TOLERANCE), model_id=next_id)
        )
    results = _evaluate_on_common_records(valid_df.filter(is_held_out), spec, models)
    serving = models[-1] if results[-1].total_loss < results[0].total_loss else champion
    if serving is not champion:
        store.save_model(serving)
    rows = [
        (
            role,
            model.model_id,
            model.rows_seen,
            result.n_used,
            result.log_loss,
            model is serving,
        )
        for role, model, result in zip(("champion", "challenger"), models, results)
    ]
    schema = """role string, model_id bigint, rows_seen bigint, n_compared bigint,
        log_loss double, is_serving boolean"""
    return create_small_dataframe(records.sparkSession, rows, schema)


def cross_validate(records: DataFrame, spec: FeatureSpec, n_folds: int) -> DataFrame:
    """Return test metrics for each fold, fitting features and a model on the other folds.

    Folds are grouped by ``application_id``, so resubmitted applications cannot leak between the
    training and test sets. Loss and accuracy are null unless the training set has both labels and
    the test fold has a record that the model can score. The folds are fitted concurrently.
    """
    folds_df = materialize(
        _with_folds(_filter_usable_records(records, spec), spec, n_folds)
    )
    sizes = dict(folds_df.groupBy("fold").count().collect())

    def evaluate_fold(fold: int) -> tuple:
        test_df = folds_df.filter(col("fold") == fold)
        train_df = folds_df.filter(col("fold") != fold)
        model = fit_model(train_df, spec, TIGHT_TOLERANCE)
        (result,) = (
            _evaluate_on_common_records(test_df, spec, [model])
            if model
            else [Evaluation()]
        )
        has_valid_metrics = result.n_used and _has_both_labels(train_df)
        metrics = (
            (result.log_loss, result.accuracy) if has_valid_metrics else (None, None)
        )
        fold_size = sizes.get(fold, 0)
        return (
            fold,
            sum(sizes.values()) - fold_size,
            result.n_used,
            fold_size - result.n_used,
            *metrics,
        )

    with ThreadPoolExecutor(n_folds) as pool:
        rows = list(pool.map(evaluate_fold, range(n_folds)))
    schema = """fold int, n_train bigint, n_test bigint, n_skipped bigint,
        log_loss double, accuracy double"""
    return create_small_dataframe(records.sparkSession, rows, schema)


def _filter_usable_records(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    return records.filter(spec.is_complete() & is_binary("label"))


def _has_both_labels(valid_df: DataFrame) -> bool:
    return bool(valid_df.agg(F.min("label") < F.max("label")).first()[0])


def _with_folds(valid_df: DataFrame, spec: FeatureSpec, n_folds: int) -> DataFrame:
    """Assign ``fold`` by the application's minimum ``record_id``, or else by the record's own."""
    duplicates, join = prepare_lookup(
        valid_df.filter("application_id != ''")
        .groupBy(expr("application_id AS _key"))
        .agg(expr("min(record_id) AS first_id"), expr("count(*) AS n_records"))
        .filter("n_records > 1")
    )
    fold_expr = f"int(pmod(coalesce(first_id, record_id), {n_folds})) AS fold"
    joined_df = join(valid_df, duplicates, col("application_id"))
    return joined_df.selectExpr(fold_expr, "batch_id", "label", *spec.columns)


def _evaluate_on_common_records(
    valid_df: DataFrame, spec: FeatureSpec, models: Sequence[Model]
) -> list[Evaluation]:
    """Evaluate the models in one pass over the records that all of them can score."""
    df, margin_cols = valid_df.select(*spec.columns, "label"), []
    for i, model in enumerate(models):
        margin_cols.append(f"margin_{i}")
        df = score(df, spec, model).select(
            *df.columns, col("margin").alias(margin_cols[-1])
        )
    aggregates = (
        struct(
            count("*"),
            count_if(logistic.prediction(margin) == col("label")),
            coalesce(F.sum(logistic.log_loss(margin, "label")), lit(0.0)),
        )
        for margin in margin_cols
    )
    return [
        Evaluation(*totals)
        for totals in df.dropna(subset=margin_cols).agg(*aggregates).first()
    ]
