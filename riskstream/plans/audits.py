"""Data quality checks on archived records, for values that would break or degrade training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from riskstream.functions.numbers import is_binary
from riskstream.loans import AMOUNT, FEATURES, FULL_WIDTH, INCOME, NUMBER_RANGES, RATIO
from riskstream.operators import record_audits
from riskstream.sources.tables import APPLICATIONS, CATEGORY_LEVELS, read_newest_model

# Allow 0.005 for rounding the ratio to two decimal places, plus a little for floating-point error.
RATIO_TOLERANCE = 0.00501


def value_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values that the publisher could not have produced, per batch and field.

    A category is valid if it is declared, a numeric value if it is within the publisher's range,
    and the ratio if it is consistent with the record's amount and income.
    """
    records = APPLICATIONS.read(spark, data_dir)
    levels = CATEGORY_LEVELS.read(spark, data_dir)
    conditions = {
        name: col(name).between(*bounds) for name, bounds in NUMBER_RANGES.items()
    }
    conditions[RATIO] = (
        F.abs(col(RATIO) - try_divide(AMOUNT, INCOME)) <= RATIO_TOLERANCE
    )
    conditions["label"] = is_binary("label")
    return record_audits.count_valid_values(records, conditions).unionByName(
        record_audits.count_declared_categories(records, FEATURES.categories, levels)
    )


def strict_batch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which batches have only valid numeric values and labels, and the full feature width.

    A strict trainer would fail on any other batch. Records with a null category don't invalidate
    a batch, since fitting drops them anyway.
    """
    return record_audits.validate_batches(
        APPLICATIONS.read(spark, data_dir), FEATURES, FULL_WIDTH
    )


def slot_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feature slot names from a per-batch fit, and flag changes between batches.

    Slots are ordered by category frequency, so a refit can reorder them. A weight left in the same
    slot would then apply to a different category.
    """
    return record_audits.compare_slot_layouts(
        APPLICATIONS.read(spark, data_dir), FEATURES
    )


def approx_number_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles per batch and numeric field to reveal outliers that skew scaling."""
    return record_audits.estimate_quantiles(
        APPLICATIONS.read(spark, data_dir), FEATURES.numbers
    )


def number_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch's means and standard deviations with the latest model's scaling values.

    ``mean_shift`` is in units of the model's standard deviation, and ``spread_ratio`` is 1 if the
    standard deviation is unchanged.
    """
    state = read_newest_model(spark, data_dir).features
    return record_audits.measure_drift(
        APPLICATIONS.read(spark, data_dir), FEATURES, state
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary categories that cause the latest model to skip records.

    Strings are matched exactly, so values that differ only in case or padding are also reported.
    """
    state = read_newest_model(spark, data_dir).features
    return record_audits.find_unseen_categories(
        APPLICATIONS.read(spark, data_dir), FEATURES, state
    )
