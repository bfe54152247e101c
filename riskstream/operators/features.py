"""Fit feature preprocessing and encode records as feature vectors.

The vectors match those of an MLlib pipeline of ``StringIndexer``, ``OneHotEncoder``,
``StandardScaler`` and ``VectorAssembler``. Fitting takes two aggregations instead of one job per
column: :func:`fit_vocabulary_table` and :func:`compute_numeric_moments`. Their results can be kept
as DataFrames of any size or converted to a model's :class:`~riskstream.models.FeatureState`.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, expr, lit, struct, when

from riskstream.functions.literals import runtime_parameter, typed_literal
from riskstream.functions.numbers import is_finite, mean_of_finite, safe_stddev, z_score
from riskstream.functions.vectors import one_hot
from riskstream.models import FeatureSpec, FeatureState, Vocabularies
from riskstream.operators.lookups import prepare_lookup
from riskstream.operators.vocabularies import (
    frequency_ordering,
    count_categories,
    fetch_vocabularies,
    index_categories,
    is_indexed,
    look_up_by_join,
    look_up_in_lists,
    rank_categories,
    build_ranked_vocabulary_table,
)
from riskstream.sources.files import materialize

# Maximum category values a model stores in lists. Larger vocabularies use equivalent tables.
MAX_LISTED_VALUES = 10_000

_SCALING_TYPE = "struct<means: array<double>, stddevs: array<double>>"


def fit_vocabulary_table(
    records: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Build the vocabulary table from records whose numeric features are all finite."""
    return count_categories(
        records.filter(is_finite(*spec.numbers)), spec.categories, by
    )


def compute_numeric_moments(
    records: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_complete``, ``means`` and ``stddevs`` over each ``by`` group's complete records.

    Uses the sample standard deviation, or 0 where it is undefined. Supports streaming DataFrames.
    """
    stddevs = (coalesce(safe_stddev(name), lit(0.0)) for name in spec.numbers)
    return (
        records.filter(spec.is_complete())
        .groupBy(*by)
        .agg(
            expr("count(*) AS n_complete"),
            array(*map(mean_of_finite, spec.numbers)).alias("means"),
            array(*stddevs).alias("stddevs"),
        )
    )


def fit_feature_state(
    records: DataFrame,
    spec: FeatureSpec,
    fixed_vocabularies: Vocabularies | None = None,
) -> FeatureState | None:
    """Fit a model's feature state, or return None if there are no complete records.

    ``fixed_vocabularies`` are used as given, so the vector size doesn't depend on the data.
    """
    (moments,) = compute_numeric_moments(records, spec).collect()
    if not moments.n_complete:
        return None
    counts = None if fixed_vocabularies else fit_vocabulary_table(records, spec)
    vocabularies = fixed_vocabularies or fetch_vocabularies(
        counts, spec.categories, frequency_ordering(), MAX_LISTED_VALUES
    )
    if vocabularies:
        return FeatureState(vocabularies, moments.means, moments.stddevs)
    table = _with_slots(spec, rank_categories(counts, frequency_ordering()))
    return FeatureState([], moments.means, moments.stddevs, table)


def to_table_backed_state(
    spark: SparkSession, spec: FeatureSpec, state: FeatureState
) -> FeatureState:
    """Convert a feature state to the table-backed form required by wide models."""
    table = _with_slots(
        spec, build_ranked_vocabulary_table(spark, spec.categories, state.vocabularies)
    )
    return FeatureState([], state.means, state.stddevs, table)


def vocabulary_sizes(spec: FeatureSpec, state: FeatureState) -> dict[str, int]:
    """Return the vocabulary size of each categorical feature."""
    if state.table is None:
        return dict(zip(spec.categories, map(len, state.vocabularies)))
    return _vocabulary_sizes_from_table(spec, state.table)


def look_up_and_scale(
    records: DataFrame, spec: FeatureSpec, state: FeatureState
) -> DataFrame:
    """Add the ``<category>_index``, ``<category>_size`` and ``<number>_scaled`` columns."""
    if state.table is None:
        indexed = look_up_in_lists(records, spec.categories, state.vocabularies)
    else:
        indexed = look_up_by_join(records, spec.categories, state.table)
    return _scale_with_moments(indexed, spec, state.means, state.stddevs)


def has_vector(spec: FeatureSpec) -> Column:
    """Check that an indexed record has only known categories and finite numeric features."""
    return is_indexed(spec.categories) & is_finite(*spec.numbers)


def index_and_scale_valid(
    records: DataFrame, spec: FeatureSpec, state: FeatureState
) -> DataFrame:
    """Apply :func:`look_up_and_scale` and keep only the records that can be vectorized."""
    return look_up_and_scale(records, spec, state).filter(has_vector(spec))


def encode(records: DataFrame, spec: FeatureSpec, state: FeatureState) -> DataFrame:
    """Add ``features`` to the records that :func:`index_and_scale_valid` keeps."""
    return index_and_scale_valid(records, spec, state).select(
        *records.columns, _feature_vector(spec)
    )


def encode_by_tables(
    records: DataFrame, spec: FeatureSpec, categories: DataFrame, moments: DataFrame
) -> DataFrame:
    """Like :func:`encode`, but use vocabulary and moments tables to support any cardinality."""
    finite_records = records.filter(is_finite(*spec.numbers))
    scaling_stats = moments.first()
    indexed = index_categories(
        finite_records, spec.categories, categories, frequency_ordering()
    )
    scaled = _scale_with_moments(
        indexed, spec, scaling_stats.means, scaling_stats.stddevs
    )
    return scaled.select(*records.columns, _feature_vector(spec))


def fit_and_encode(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Fit preprocessing on the records and add ``features`` to the complete ones."""
    categories = fit_vocabulary_table(records, spec)
    moments = compute_numeric_moments(records, spec)
    return encode_by_tables(records, spec, categories, moments)


def fit_and_encode_groups(
    records: DataFrame, spec: FeatureSpec, by: Sequence[str]
) -> DataFrame:
    """Add ``features`` using preprocessing fitted per ``by`` group, for all groups at once.

    The fitted state stays in DataFrames that are joined back, so any number of groups is supported.
    """
    ranked = rank_categories(
        fit_vocabulary_table(records, spec, by), frequency_ordering(), by
    )
    indexed = look_up_by_join(
        records.filter(spec.is_complete()), spec.categories, ranked, by
    )
    group_key = struct(*by)
    scaling_stats, join = prepare_lookup(
        compute_numeric_moments(records, spec, by).select(
            group_key.alias("_key"), struct("means", "stddevs").alias("_scaling")
        )
    )
    scaled = _apply_scaling(join(indexed, scaling_stats, group_key), spec)
    return scaled.select(*records.columns, _feature_vector(spec))


def standardize(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``<number>_scaled`` to complete records, using their means and standard deviations."""
    moments = compute_numeric_moments(records, spec).first()
    return _scale_with_moments(
        records.filter(spec.is_complete()), spec, moments.means, moments.stddevs
    )


def _vocabulary_sizes_from_table(
    spec: FeatureSpec, ranked: DataFrame
) -> dict[str, int]:
    sizes = dict(
        ranked.filter("category_index = 0")
        .select("field_name", "n_categories")
        .collect()
    )
    return {name: sizes[name] for name in spec.categories}


def _with_slots(spec: FeatureSpec, ranked: DataFrame) -> DataFrame:
    """Add the vector index ``slot`` to a ranked vocabulary; null for each field's last category."""
    materialized = materialize(
        ranked.select("field_name", "category", "category_index", "n_categories")
    )
    offsets = accumulate(
        (
            size - 1
            for size in _vocabulary_sizes_from_table(spec, materialized).values()
        ),
        initial=0,
    )
    offset_by_field = typed_literal(
        dict(zip(spec.categories, offsets)), "map<string, int>"
    )
    slot = offset_by_field[col("field_name")] + col("category_index")
    has_slot = expr("category_index < n_categories - 1")
    return materialized.withColumn("slot", when(has_slot, slot))


def _scale_with_moments(
    df: DataFrame, spec: FeatureSpec, means: list[float], stddevs: list[float]
) -> DataFrame:
    scaling_stats = runtime_parameter(
        {"means": means, "stddevs": stddevs}, _SCALING_TYPE
    )
    return _apply_scaling(df.withColumn("_scaling", scaling_stats), spec)


def _apply_scaling(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add z-scores computed from each row's ``_scaling`` struct, then drop that column."""
    z_scores = {
        f"{name}_scaled": z_score(
            name, f"_scaling.means[{i}]", f"_scaling.stddevs[{i}]"
        )
        for i, name in enumerate(spec.numbers)
    }
    return df.withColumns(z_scores).drop("_scaling")


def _feature_vector(spec: FeatureSpec) -> Column:
    one_hot_vectors = (
        one_hot(f"{name}_index", f"{name}_size") for name in spec.categories
    )
    numeric_vector = array(*(f"{name}_scaled" for name in spec.numbers))
    return concat(*one_hot_vectors, numeric_vector).alias("features")
