"""Score batch and streaming records with saved models.

Scoring never builds a feature vector. Instead, a model is converted to a *scorer*: a struct with a
map from value to margin effect for each categorical field, and a ``mean`` and per-unit ``slope``
for each numeric field. The margin is then a single short compiled expression. It is null for
records with an unseen category or a non-finite numeric value.
"""

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from riskstream.functions import logistic
from riskstream.functions.literals import runtime_parameter
from riskstream.functions.numbers import is_finite
from riskstream.models import FeatureSpec, Model
from riskstream.operators.lookups import join_periods, prepare_lookup
from riskstream.operators.versions import with_validity_periods, slot_offset_sql
from riskstream.operators.vocabularies import MAX_INLINE_VALUES
from riskstream.sources.tables import create_small_dataframe

# Scorer entry for a numeric field that can't be scaled because it has no variance.
_NEUTRAL_NUMERIC_TERM = {"mean": 0.0, "slope": 0.0}


def score(records: DataFrame, spec: FeatureSpec, model: Model) -> DataFrame:
    """Add ``model_id``, ``margin``, ``probability`` and ``prediction`` to every record."""
    return _add_predictions(_with_scorer(records, spec, model), spec)


def score_with_status(records: DataFrame, spec: FeatureSpec, model: Model) -> DataFrame:
    """Like :func:`score`, but add a ``status``: 'scored', or the reason the record was skipped."""
    terms = _margin_terms("_scorer", spec)
    is_unseen = expr(" OR ".join(f"{terms[name]} IS NULL" for name in spec.categories))
    status = (
        when(~spec.has_categories(), "missing_category")
        .when(is_unseen, "unseen_category")
        .when(~is_finite(*spec.numbers), "bad_number")
        .otherwise("scored")
    )
    return _add_predictions(
        _with_scorer(records, spec, model).withColumn("status", status), spec
    )


def score_as_of(
    records: DataFrame, time_col: str, spec: FeatureSpec, versions: DataFrame
) -> DataFrame:
    """Like :func:`score`, but use the model version current at each record's time, if any."""
    periods = with_validity_periods(versions).select(
        "valid_from", "valid_until", _scorer_column(spec)
    )
    return _add_predictions(join_periods(records, time_col, periods), spec)


def explain_defaults(
    records: DataFrame, spec: FeatureSpec, model: Model, n_reasons: int
) -> DataFrame:
    """Return the top ``n_reasons`` adverse fields for each predicted default, one row per field.

    A field's ``contribution`` is its effect on the margin relative to a baseline: the mean for a
    numeric field, or the mean effect across values for a categorical field. Only positive
    contributions count as reasons. ``reason_rank`` is 1-based.
    """
    terms = _margin_terms("_scorer", spec)
    baselines = _mean_effects(records.sparkSession, model, spec)
    reasons = (
        struct(
            (expr(term) - baselines.get(name, 0.0)).alias("adds"),
            lit(name).alias("field"),
        )
        for name, term in terms.items()
    )
    top_reasons = F.slice(sort_array(array(*reasons), asc=False), 1, n_reasons)
    return (
        _with_scorer(records, spec, model)
        .filter(margin("_scorer", spec) > 0)
        .select("*", posexplode(top_reasons).alias("_place", "_reason"))
        .filter("_reason.adds > 0")
        .selectExpr(
            *records.columns,
            "_place + 1 AS reason_rank",
            "_reason.field AS field_name",
            "_reason.adds AS contribution",
        )
    )


def margin(scorer_col: str, spec: FeatureSpec) -> Column:
    """Compute a record's margin using the scorer in ``scorer_col``."""
    margin_sql = " + ".join(
        [f"{scorer_col}.intercept", *_margin_terms(scorer_col, spec).values()]
    )
    return when(is_finite(*spec.numbers), expr(margin_sql))


def scorer_type(spec: FeatureSpec) -> str:
    """Return the DDL type of the scorer struct."""
    fields = ["model_id: bigint", "intercept: double"]
    fields += [f"{name}: map<string, double>" for name in spec.categories]
    fields += [f"{name}: struct<mean: double, slope: double>" for name in spec.numbers]
    return f"struct<{', '.join(fields)}>"


def to_scorer(model: Model, spec: FeatureSpec) -> dict:
    """Convert a model to a dict matching :func:`scorer_type`.

    The scorer covers every learned category that the model holds in memory, including those absent
    from its last batch. A model without fitted features gives an empty scorer that scores nothing.
    """
    if model.features is None:
        return {}
    scorer = {"model_id": model.model_id, "intercept": model.coefficients.intercept}
    scorer |= zip(spec.categories, model.known_effects())
    for name, weight, mean, stddev in zip(
        spec.numbers,
        model.number_weights(),
        model.features.means,
        model.features.stddevs,
    ):
        scorer[name] = (
            {"mean": mean, "slope": weight / stddev}
            if stddev
            else _NEUTRAL_NUMERIC_TERM
        )
    return scorer


def effects_table(spark: SparkSession, model: Model, spec: FeatureSpec) -> DataFrame:
    """Return the ``effect`` of each ``field_name`` and ``category`` known to the model."""
    if not model.is_wide:
        field_effects = zip(
            spec.categories, model.known_effects() if model.features else []
        )
        rows = [
            (name, *entry)
            for name, effects in field_effects
            for entry in effects.items()
        ]
        return create_small_dataframe(
            spark, rows, "field_name string, category string, effect double"
        )
    current = model.features.table.join(
        model.coefficients.table, "slot", "left"
    ).selectExpr("field_name", "category", "coalesce(weight, 0D) AS effect")
    return (
        current
        if model.resting_table is None
        else current.unionByName(model.resting_table)
    )


def _mean_effects(
    spark: SparkSession, model: Model, spec: FeatureSpec
) -> dict[str, float]:
    if model.is_wide:
        return dict(
            effects_table(spark, model, spec)
            .groupBy("field_name")
            .avg("effect")
            .collect()
        )
    scorer = to_scorer(model, spec)
    return {
        name: fmean(scorer[name].values()) for name in spec.categories if name in scorer
    }


def _scorer_column(spec: FeatureSpec) -> Column:
    """Build the column equivalent of :func:`to_scorer` for a table of model versions."""
    fields = ["model_id", "intercept"]
    for i, name in enumerate(spec.categories):
        vocabulary = f"vocabularies[{i}]"
        weights = f"slice(weights, {slot_offset_sql(i)} + 1, size({vocabulary}) - 1)"
        fields.append(
            f"map_from_arrays({vocabulary}, array_append({weights}, 0D)) AS {name}"
        )
    for i, name in enumerate(spec.numbers):
        weight = f"weights[{slot_offset_sql(len(spec.categories))} + {i}]"
        slope = f"coalesce(try_divide({weight}, stddevs[{i}]), 0D)"
        fields.append(f"struct(means[{i}] AS mean, {slope} AS slope) AS {name}")
    return expr(f"struct({', '.join(fields)}) AS _scorer")


def _margin_terms(scorer_col: str, spec: FeatureSpec) -> dict[str, str]:
    """Return the SQL expression for each field's contribution to the margin."""
    effects = {name: f"{scorer_col}.{name}[{name}]" for name in spec.categories}
    return effects | {
        name: f"({name} - {scorer_col}.{name}.mean) * {scorer_col}.{name}.slope"
        for name in spec.numbers
    }


def _with_scorer(records: DataFrame, spec: FeatureSpec, model: Model) -> DataFrame:
    """Add ``_scorer``. Spark map lookups are linear, so high-cardinality fields use a join."""
    scorer = to_scorer(model, spec)
    join_fields = [
        name
        for name in spec.categories
        if model.is_wide or len(scorer.get(name, ())) > MAX_INLINE_VALUES
    ]
    inline_scorer = runtime_parameter(
        scorer | dict.fromkeys(join_fields), scorer_type(spec)
    )
    if not join_fields:
        return records.withColumn("_scorer", inline_scorer)

    effects, join = prepare_lookup(effects_table(records.sparkSession, model, spec))
    full_scorer = col("_scorer")
    entry_cols = [f"_entry_of_{name}" for name in join_fields]
    for name, entry_col in zip(join_fields, entry_cols):
        field_effects = effects.filter(col("field_name") == name)
        lookup = field_effects.selectExpr(
            "category AS _key", f"map(category, effect) AS {entry_col}"
        )
        records = join(records, lookup, col(name))
        full_scorer = full_scorer.withField(name, col(entry_col))
    return (
        records.withColumn("_scorer", inline_scorer)
        .withColumn("_scorer", full_scorer)
        .drop(*entry_cols)
    )


def _add_predictions(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    margins = records.select(
        "*", "_scorer.model_id", margin("_scorer", spec).alias("margin")
    )
    return margins.drop("_scorer").withColumns(
        {
            "probability": logistic.probability("margin"),
            "prediction": logistic.prediction("margin"),
        }
    )
