"""Feature engineering jobs on the archive, covering individual stages and the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskstream.functions.vectors import one_hot
from riskstream.learning.examples import expand_vectors
from riskstream.loans import FEATURES, FULL_WIDTH
from riskstream.operators import features, vocabularies
from riskstream.sources.files import make_unique_path, write_and_read
from riskstream.sources.tables import APPLICATIONS, CATEGORY_LEVELS, LEARNER_ROWS


def category_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each categorical field's values in the archive and index them by descending frequency.

    Ties are broken by code point. Fields are fitted in order, and a record with a null in one
    field is excluded from the counts for subsequent fields.
    """
    counts = vocabularies.count_categories(
        APPLICATIONS.read(spark, data_dir), FEATURES.categories
    )
    return vocabularies.rank_categories(counts, vocabularies.frequency_ordering()).drop(
        "n_categories"
    )


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories to their fitted indexes, dropping records with a null category."""
    records = APPLICATIONS.read(spark, data_dir)
    fields = FEATURES.categories
    counts = vocabularies.count_categories(records, fields)
    indexed = vocabularies.index_categories(
        records, fields, counts, vocabularies.frequency_ordering()
    )
    return indexed.select("record_id", *(f"{name}_index" for name in fields)).toDF(
        "record_id", "home_index", "intent_index", "prior_index"
    )


def declared_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode using the declared category levels, so vector size is independent of the data.

    A field with k levels yields k - 1 indicators, with the last level encoded as all zeros.
    Records with a null or undeclared value are dropped.
    """
    records = APPLICATIONS.read(spark, data_dir)
    levels = CATEGORY_LEVELS.read(spark, data_dir)
    fields = FEATURES.categories
    indexed = vocabularies.index_categories(
        records, fields, levels, ["level_index", "level_id"]
    )
    one_hot_columns = (one_hot(f"{name}_index", f"{name}_size") for name in fields)
    return indexed.select("record_id", *one_hot_columns).toDF(
        "record_id", "home_flags", "intent_flags", "prior_flags"
    )


def standardize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the four numeric features of every complete record to z-scores."""
    scaled = features.standardize(APPLICATIONS.read(spark, data_dir), FEATURES)
    return scaled.select(
        "record_id", *(f"{name}_scaled" for name in FEATURES.numbers)
    ).toDF("record_id", "income_scaled", "amount_scaled", "rate_scaled", "ratio_scaled")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature pipeline on the whole archive and encode every complete record.

    A record is complete if all categorical features are non-null and all numeric features are
    finite. Labels are passed through unchanged.
    """
    encoded = features.fit_and_encode(APPLICATIONS.read(spark, data_dir), FEATURES)
    return encoded.select("record_id", "features", "label")


def features_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and encode each batch independently, matching a trainer that refits on every batch."""
    records = APPLICATIONS.read(spark, data_dir)
    encoded = features.fit_and_encode_groups(records, FEATURES, ["batch_id"])
    return encoded.select("record_id", "batch_id", "features")


def frozen_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the first usable batch, then encode all batches with the saved feature state.

    The state is saved as the ``categories`` and ``moments`` tables. Records with a category not
    seen in that batch are dropped.
    """
    records = APPLICATIONS.read(spark, data_dir)
    root = output_dir or make_unique_path(spark, "features")
    (first_batch_id,) = (
        records.filter(FEATURES.is_complete()).agg(F.min("batch_id")).first()
    )
    first_batch = records.filter(col("batch_id") == lit(first_batch_id))
    categories = write_and_read(
        features.fit_vocabulary_table(first_batch, FEATURES), f"{root}/categories"
    )
    moments = write_and_read(
        features.compute_numeric_moments(first_batch, FEATURES), f"{root}/moments"
    )
    encoded = features.encode_by_tables(records, FEATURES, categories, moments)
    return encoded.select("record_id", "batch_id", "features")


def densify_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored sparse and dense vectors to arrays, and flag the rows usable for training.

    No rows are dropped. A row is usable if its vector has ``FULL_WIDTH`` elements, all finite,
    and its label is 0 or 1.
    """
    densified = expand_vectors(LEARNER_ROWS.read(spark, data_dir), FULL_WIDTH)
    return densified.select("row_id", "features", "label", "is_usable")
