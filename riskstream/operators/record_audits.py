"""Per-batch data quality and drift checks against feature and model expectations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from riskstream.functions.literals import typed_literal
from riskstream.functions.numbers import (
    approx_quantiles,
    finite_or_null,
    is_binary,
    is_finite,
    safe_stddev,
)
from riskstream.models import FeatureSpec, FeatureState
from riskstream.operators.aggregates import aggregate_and_unpivot, coalesce_for_sketches
from riskstream.operators.features import fit_vocabulary_table
from riskstream.operators.ordering import with_previous
from riskstream.operators.vocabularies import (
    frequency_ordering,
    mask_after_first_null,
    rank_categories,
)
from riskstream.sources.files import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def count_valid_values(
    records: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count null, valid and invalid values per batch and field, using each field's condition."""
    aggs_by_field = {
        name: [
            expr(f"count_if({name} IS NULL) AS n_null"),
            count(when(is_valid, col(name))).alias("n_valid"),
            count(name).alias("n_values"),
        ]
        for name, is_valid in conditions.items()
    }
    counts = aggregate_and_unpivot(records, ["batch_id"], "field_name", aggs_by_field)
    return counts.selectExpr("* EXCEPT (n_values)", "n_values - n_valid AS n_invalid")


def count_declared_categories(
    records: DataFrame, fields: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Count null, valid and invalid values per batch and field; ``levels`` lists the valid ones."""
    declared = levels.selectExpr(
        "field_name", "category", "true AS is_declared"
    ).distinct()
    return (
        _count_values(records, fields)
        .join(declared, ["field_name", "category"], "left")
        .groupBy("batch_id", "field_name")
        .agg(
            expr("sum(if(category IS NULL, n_rows, 0)) AS n_null"),
            expr("sum(if(is_declared, n_rows, 0)) AS n_valid"),
            expr("sum(if(category IS NULL OR is_declared, 0, n_rows)) AS n_invalid"),
        )
    )


def find_unseen_categories(
    records: DataFrame, spec: FeatureSpec, state: FeatureState
) -> DataFrame:
    """Return out-of-vocabulary categories with their frequency and the first batch they occur in."""
    vocabularies = dict(zip(spec.categories, state.vocabularies))
    return (
        _count_values(records, spec.categories)
        .withColumn("known", typed_literal(vocabularies, "map<string, array<string>>"))
        .filter("NOT array_contains(known[field_name], category)")
        .groupBy("field_name", "category")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("count(*) AS n_batches"),
            expr("min(batch_id) AS first_batch_id"),
        )
        .withColumn(
            "row_share", try_divide("n_rows", records.selectExpr("count(*)").scalar())
        )
    )


def measure_drift(
    records: DataFrame, spec: FeatureSpec, state: FeatureState
) -> DataFrame:
    """Compare per-batch means and stddevs of finite values with the saved scaling statistics."""
    aggs_by_field = {
        name: [
            expr(f"count({name}) AS n_values"),
            expr(f"avg({name}) AS mean_value"),
            safe_stddev(name).alias("stddev_value"),
            lit(mean).alias("saved_mean"),
            lit(stddev).alias("saved_stddev"),
        ]
        for name, mean, stddev in zip(spec.numbers, state.means, state.stddevs)
    }
    finite_df = _nullify_non_finite(records, spec.numbers)
    return aggregate_and_unpivot(
        finite_df, ["batch_id"], "field_name", aggs_by_field
    ).selectExpr(
        "* EXCEPT (saved_mean, saved_stddev)",
        "try_divide(mean_value - saved_mean, saved_stddev) AS mean_shift",
        "try_divide(stddev_value, saved_stddev) AS spread_ratio",
    )


def estimate_quantiles(records: DataFrame, numeric_fields: Sequence[str]) -> DataFrame:
    """Return the count and five approximate quantiles of finite values per batch and field.

    Groups with no finite values are omitted.
    """
    aggs_by_field = {
        name: [
            expr(f"count({name}) AS n_values"),
            approx_quantiles(name, QUANTILES.values()).alias("quantiles"),
        ]
        for name in numeric_fields
    }
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    finite_df = coalesce_for_sketches(_nullify_non_finite(records, numeric_fields))
    return (
        aggregate_and_unpivot(finite_df, ["batch_id"], "field_name", aggs_by_field)
        .filter("n_values > 0")
        .selectExpr("* EXCEPT (quantiles)", *quantile_exprs)
    )


def validate_batches(
    records: DataFrame, spec: FeatureSpec, expected_width: int
) -> DataFrame:
    """Check that each batch has no invalid values and yields the expected feature vector width."""
    has_categories = spec.has_categories()
    # Pre-aggregate by category combination to avoid running distinct counts over the raw rows.
    combinations = (
        mask_after_first_null(records, spec.categories)
        .groupBy("batch_id", *spec.categories)
        .agg(
            count_if(~has_categories).alias("n_dropped"),
            count_if(has_categories & ~is_finite(*spec.numbers)).alias("n_bad_numbers"),
            count_if(has_categories & ~is_binary("label")).alias("n_bad_labels"),
        )
    )
    return (
        combinations.groupBy("batch_id")
        .agg(
            expr("sum(n_dropped) AS n_dropped"),
            expr("sum(n_bad_numbers) AS n_bad_numbers"),
            expr("sum(n_bad_labels) AS n_bad_labels"),
            array(*map(count_distinct, spec.categories))
            .cast("array<int>")
            .alias("sizes"),
        )
        .selectExpr(
            "* EXCEPT (sizes)",
            "array_min(sizes) AS fewest_values",
            f"aggregate(sizes, {len(spec.numbers)}, (n, k) -> n + greatest(k - 1, 0)) AS n_slots",
        )
        .selectExpr(
            "*",
            f"""n_bad_numbers = 0 AND n_bad_labels = 0 AND fewest_values >= 2
                AND n_slots = {expected_width} AS is_accepted""",
        )
    )


def compare_slot_layouts(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Fit each batch independently and compare its slot names with the previous fitted batch's."""
    counts = materialize(fit_vocabulary_table(records, spec, ["batch_id"]))
    sizes = array(*(count_if(col("field_name") == name) for name in spec.categories))
    vocab_sizes = (
        counts.groupBy("batch_id")
        .agg(sizes.alias("sizes"))
        .filter("array_min(sizes) > 0")
    )
    batches = with_previous(vocab_sizes, [], "batch_id", ["batch_id"])
    slots = materialize(_build_slot_names(counts, vocab_sizes, spec))
    previous_slots = slots.toDF("previous_batch_id", "slot", "previous_name")
    return (
        slots.join(batches, "batch_id")
        .join(previous_slots, ["previous_batch_id", "slot"], "left")
        .selectExpr(
            "batch_id",
            "slot",
            "slot_name",
            "previous_name",
            "previous_batch_id IS NOT NULL AND NOT slot_name <=> previous_name AS has_changed",
        )
    )


def _build_slot_names(
    counts: DataFrame, vocab_sizes: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return every ``slot`` and ``slot_name`` for the batches in ``vocab_sizes``."""

    def offset_sql(n_fields: int | str) -> str:
        return f"int(aggregate(slice(sizes, 1, {n_fields}), 0L, (n, size) -> n + size - 1))"

    field_index = array_position(lit(list(spec.categories)), col("field_name")) - 1
    one_hot_slots = (
        rank_categories(counts, frequency_ordering(), ["batch_id"])
        .filter("category_index < n_categories - 1")
        .withColumn("place", field_index.cast("int"))
        .join(vocab_sizes, "batch_id")
        .selectExpr(
            "batch_id",
            f"{offset_sql('place')} + category_index AS slot",
            "field_name || '=' || category AS slot_name",
        )
    )
    numeric_slots = vocab_sizes.select(
        "*", posexplode(lit(list(spec.numbers)))
    ).selectExpr(
        "batch_id",
        f"{offset_sql(len(spec.categories))} + pos AS slot",
        "col AS slot_name",
    )
    return one_hot_slots.unionByName(numeric_slots)


def _count_values(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count rows per batch, field and value, including nulls."""
    unpivoted = records.unpivot("batch_id", list(fields), "field_name", "category")
    return unpivoted.groupBy("batch_id", "field_name", "category").agg(
        expr("count(*) AS n_rows")
    )


def _nullify_non_finite(records: DataFrame, numeric_fields: Sequence[str]) -> DataFrame:
    return records.withColumns({name: finite_or_null(name) for name in numeric_fields})
