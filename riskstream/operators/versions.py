"""Queries over a table of model versions, in the schema returned by the model store."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskstream.models import FeatureSpec, Model
from riskstream.operators.lookups import iterate_rows, join_periods


def iterate_models(versions: DataFrame, expected_max_rows: int) -> Iterator[Model]:
    """Iterate over all model versions in ascending model id order."""
    rows = iterate_rows(versions.orderBy("model_id"), expected_max_rows)
    return (Model.from_document(row.asDict()) for row in rows)


def with_validity_periods(versions: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_until``, dropping versions that were never current.

    A version is current from the time it is saved until any higher model id is first saved.
    """
    # Select only ids and timestamps to keep the weights out of this unpartitioned window.
    newer_window = Window.orderBy(desc("model_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    periods = versions.select(
        "model_id",
        col("saved_at").alias("valid_from"),
        F.min("saved_at").over(newer_window).alias("valid_until"),
    ).filter("valid_until IS NULL OR valid_from < valid_until")
    return versions.join(periods, "model_id")


def with_model_as_of(
    df: DataFrame, time_col: str, versions: DataFrame, width: int
) -> DataFrame:
    """As-of join rows to model versions, defaulting to an untrained model of ``width`` weights."""
    return join_periods(
        df, time_col, with_validity_periods(versions).drop("batch_id")
    ).selectExpr(
        *df.columns,
        "model_id IS NULL AS is_untrained",
        "model_id",
        "coalesce(rows_seen, 0) AS rows_seen",
        f"coalesce(weights, array_repeat(0D, {width})) AS weights",
        "coalesce(intercept, 0D) AS intercept",
    )


def slot_offset_sql(field_index: int) -> str:
    """Return SQL for a categorical field's first slot. Numeric slots follow the last such field."""
    return " + ".join(
        ["0", *(f"size(vocabularies[{i}]) - 1" for i in range(field_index))]
    )


def list_slots(versions: DataFrame, spec: FeatureSpec) -> DataFrame:
    """List the field, category, weight and scaling per version and slot (-1 is the intercept)."""

    def slot_sql(field="NULL", category="NULL", mean="NULL", stddev="NULL") -> str:
        return f"""struct(string({field}) AS field_name, string({category}) AS category,
                          double({mean}) AS mean_value, double({stddev}) AS stddev_value)"""

    slot_arrays = [f"array({slot_sql()})"]
    for i, name in enumerate(spec.categories):
        one_hot_values = f"slice(vocabularies[{i}], 1, size(vocabularies[{i}]) - 1)"
        slot_arrays.append(
            f"transform({one_hot_values}, value -> {slot_sql(repr(name), 'value')})"
        )
    for i, name in enumerate(spec.numbers):
        numeric_slot = slot_sql(repr(name), mean=f"means[{i}]", stddev=f"stddevs[{i}]")
        slot_arrays.append(f"array({numeric_slot})")
    slots = versions.selectExpr(
        "*", f"posexplode(concat({', '.join(slot_arrays)})) AS (place, it)"
    )
    return slots.selectExpr(
        "model_id",
        "place - 1 AS slot",
        "it.field_name",
        "it.category",
        "if(place = 0, intercept, get(weights, place - 1)) AS weight",
        "it.mean_value",
        "it.stddev_value",
    )
