"""Model evaluation metrics.

Functions that take ``scored`` expect the output of :func:`riskstream.operators.scoring.score`.
A record is *evaluable* (counted in ``n_used``) if the model could score it and its label is 0 or 1.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    avg,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    ln,
    min_by,
    posexplode,
    row_number,
    zip_with,
)

from riskstream.functions import logistic
from riskstream.functions.literals import typed_literal
from riskstream.functions.numbers import approx_quantiles, is_binary
from riskstream.models import FeatureSpec, Model
from riskstream.operators.aggregates import coalesce_for_sketches
from riskstream.operators.lookups import apply_in_pages
from riskstream.operators.ordering import with_running_totals
from riskstream.operators.scoring import to_scorer, margin, scorer_type
from riskstream.operators.versions import iterate_models
from riskstream.rules import Scorecard
from riskstream.sources.files import materialize

# Maximum number of model versions evaluated in one scan of the records.
VERSIONS_PER_PASS = 256


def filter_evaluable_records(scored: DataFrame) -> DataFrame:
    """Keep records with a non-null margin and a binary label."""
    return scored.filter(isnotnull("margin") & is_binary("label"))


def count_correct(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_used`` and ``n_correct`` per ``by`` group, even if it has no evaluable records."""
    return scored.groupBy(*by).agg(
        expr("count_if(prediction IS NOT NULL AND label IN (0, 1)) AS n_used"),
        expr("count_if(prediction = label) AS n_correct"),
    )


def confusion_by_batch(scored: DataFrame) -> DataFrame:
    """Compute the skipped record count, confusion matrix, accuracy and log loss per batch."""
    return (
        scored.selectExpr(
            "batch_id", "label", "if(label IN (0, 1), margin, NULL) AS margin"
        )
        .withColumn("prediction", logistic.prediction("margin"))
        .groupBy("batch_id")
        .agg(
            expr("count_if(margin IS NULL) AS n_skipped"),
            expr("count_if(prediction = 1 AND label = 1) AS true_pos"),
            expr("count_if(prediction = 1 AND label = 0) AS false_pos"),
            expr("count_if(prediction = 0 AND label = 0) AS true_neg"),
            expr("count_if(prediction = 0 AND label = 1) AS false_neg"),
            expr("coalesce(avg(double(prediction = label)), 0D) AS accuracy"),
            avg(logistic.log_loss("margin", "label")).alias("log_loss"),
        )
    )


def break_down_by_category(scored: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``n_used``, observed and predicted default rates, and accuracy per field and value."""
    return (
        filter_evaluable_records(scored)
        .groupBy(*fields)
        .agg(
            expr("count(*) AS n"),
            expr("sum(label) AS defaults"),
            expr("sum(prediction) AS predicted"),
            expr("count_if(prediction = label) AS correct"),
        )
        .unpivot(
            ["n", "defaults", "predicted", "correct"],
            list(fields),
            "field_name",
            "category",
        )
        .groupBy("field_name", "category")
        .agg(
            expr("sum(n) AS n_used"),
            expr("sum(defaults) / sum(n) AS default_rate"),
            expr("sum(predicted) / sum(n) AS predicted_rate"),
            expr("sum(correct) / sum(n) AS accuracy"),
        )
    )


def compute_ranking_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and Kolmogorov-Smirnov statistic.

    Both use cumulative counts over the distinct margins: a default outranks all non-defaults with
    a lower margin, and ties count as half. This avoids pairwise comparisons and binning.
    """
    counts_by_margin = (
        filter_evaluable_records(scored)
        .groupBy("margin")
        .agg(expr("sum(label) AS defaults"), expr("sum(1 - label) AS others"))
    )
    cumulative_rates = with_running_totals(
        counts_by_margin, [], ["margin"], ["defaults", "others"]
    ).selectExpr(
        "defaults",
        "others",
        "try_divide(running_others - others / 2, total_others) AS others_outranked",
        "try_divide(running_defaults, total_defaults) AS defaults_reached",
        "try_divide(running_others, total_others) AS others_reached",
    )
    return cumulative_rates.selectExpr(
        "coalesce(sum(defaults), 0) AS n_defaults",
        "coalesce(sum(others), 0) AS n_others",
        "try_divide(sum(defaults * others_outranked), sum(defaults)) AS auc",
        "max(abs(defaults_reached - others_reached)) AS ks",
    )


def compute_calibration(scored: DataFrame, n_bins: int) -> DataFrame:
    """Compare mean predicted probability with observed default rate per equal-width bin."""
    binned = filter_evaluable_records(scored).select(
        _probability_bin(n_bins).alias("band"), "probability", "label"
    )
    empty_bins = scored.sparkSession.range(0, n_bins, 1, 1).selectExpr(
        "int(id) AS band"
    )
    return (
        binned.unionByName(empty_bins, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            expr("count(label) AS n_used"),
            expr("avg(probability) AS mean_probability"),
            expr("avg(label) AS default_rate"),
        )
    )


def compute_psi_by_batch(scored: DataFrame, n_bins: int) -> DataFrame:
    """Compute the population stability index (PSI) of each scored batch against the first one.

    Additive smoothing of 0.5 records per probability bin ensures that no bin is empty.
    """
    proportions_sql = ", ".join(
        f"(count_if(band = {bin_index}) + 0.5D) / (count(*) + {n_bins} / 2)"
        for bin_index in range(n_bins)
    )
    distributions = materialize(
        scored.filter("probability IS NOT NULL")
        .withColumn("band", _probability_bin(n_bins))
        .groupBy("batch_id")
        .agg(expr("count(*) AS n_scored"), expr(f"array({proportions_sql}) AS shares"))
    )
    baseline = distributions.select(min_by("shares", "batch_id")).scalar()
    terms = zip_with(
        "shares",
        "first_shares",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return distributions.withColumn("first_shares", baseline).select(
        "batch_id", "n_scored", psi.alias("stability_index")
    )


def estimate_approval_cutoffs(
    scored: DataFrame, approval_percents: Sequence[int]
) -> DataFrame:
    """Estimate the default probability cutoff that approves each given percentage of applicants."""
    quantiles = [percent / 100 for percent in approval_percents]
    summary = coalesce_for_sketches(scored).agg(
        count("probability").alias("n_scored"),
        approx_quantiles("probability", quantiles).alias("cutoffs"),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(approval_percents))).alias("place", "percent")
    )
    return exploded.selectExpr(
        "percent AS approval_percent", "n_scored", "cutoffs[place] AS cutoff"
    )


def compare_with_scorecard(scored: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Count evaluable records and defaults, grouped by the model and scorecard risk flags."""
    return (
        scorecard.score(filter_evaluable_records(scored))
        .selectExpr(
            "prediction = 1 AS model_flag", "is_high_risk AS rule_flag", "label"
        )
        .groupBy("model_flag", "rule_flag")
        .agg(expr("count(*) AS n_used"), expr("sum(label) AS n_defaults"))
    )


def compute_accuracy_by_version(
    records: DataFrame, spec: FeatureSpec, versions: DataFrame
) -> DataFrame:
    """Compute accuracy per model version and batch, and flag the best version for each batch.

    Each page of versions is evaluated in a single scan, and only partial counts are shuffled.
    """

    def evaluate_page(models: Sequence[Model]) -> DataFrame:
        scorers = [to_scorer(model, spec) for model in models]
        scored = records.withColumn(
            "scorer", explode(typed_literal(scorers, f"array<{scorer_type(spec)}>"))
        ).withColumn("prediction", (margin("scorer", spec) > 0).cast("int"))
        return count_correct(scored, by=["scorer.model_id", "batch_id"])

    models = iterate_models(versions, VERSIONS_PER_PASS)
    ranking_window = Window.partitionBy("batch_id").orderBy(
        desc("accuracy"), desc("model_id")
    )
    return (
        apply_in_pages(models, VERSIONS_PER_PASS, evaluate_page)
        .withColumn("accuracy", expr("coalesce(try_divide(n_correct, n_used), 0D)"))
        .withColumn("is_best", row_number().over(ranking_window) == 1)
    )


def count_prediction_flips(
    records: DataFrame, spec: FeatureSpec, versions: DataFrame
) -> DataFrame:
    """Count the predictions that change between each pair of consecutive model versions."""

    def count_page_flips(model_pairs: Sequence[tuple[Model, Model]]) -> DataFrame:
        scorer_pairs = typed_literal(
            [
                {"older": to_scorer(old, spec), "newer": to_scorer(new, spec)}
                for old, new in model_pairs
            ],
            f"array<struct<older: {scorer_type(spec)}, newer: {scorer_type(spec)}>>",
        )
        # Add an unscorable all-null record so every version pair gets a row even on empty input.
        placeholder = records.sparkSession.range(0, 1, 1, 1).select()
        return (
            records.unionByName(placeholder, allowMissingColumns=True)
            .select(*spec.columns, inline(scorer_pairs))
            .select(
                "newer.model_id",
                expr("older.model_id AS previous_model_id"),
                margin("older", spec).alias("before"),
                margin("newer", spec).alias("after"),
            )
            .groupBy("model_id", "previous_model_id")
            .agg(
                expr("count(before, after) AS n_both"),
                expr("count_if(before <= 0 AND after > 0) AS n_to_default"),
                expr("count_if(before > 0 AND after <= 0) AS n_to_safe"),
                expr("count_if(before IS NULL AND after IS NOT NULL) AS n_gained"),
                expr("count_if(before IS NOT NULL AND after IS NULL) AS n_lost"),
            )
        )

    model_pairs = pairwise(iterate_models(versions, VERSIONS_PER_PASS))
    return apply_in_pages(model_pairs, VERSIONS_PER_PASS, count_page_flips)


def _probability_bin(n_bins: int) -> Column:
    """Return the zero-based, equal-width bin of ``probability``; 1.0 falls in the last bin."""
    return expr(f"least(int(probability * {n_bins}), {n_bins - 1})")
