"""Build category vocabularies and use them to encode values as indexes.

A vocabulary table has one row per ``field_name`` and ``category``. A lookup adds ``<field>_index``
and the vocabulary size ``<field>_size`` for each field. The index is null for null or
out-of-vocabulary values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, struct

from riskstream.functions.literals import runtime_parameter
from riskstream.models import Vocabularies
from riskstream.operators.lookups import prepare_lookup
from riskstream.operators.ordering import Ordering, with_running_totals
from riskstream.sources.tables import create_small_dataframe

# Maximum number of values to inline in the query plan; larger lookups use a join.
MAX_INLINE_VALUES = 256

_RANKED_SCHEMA = (
    "field_name string, category string, category_index int, n_categories int"
)


def frequency_ordering() -> Ordering:
    """Return the sort order of a fitted vocabulary: count descending, then code point ascending."""
    return [desc("n_rows"), "category"]


def mask_after_first_null(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Set every field after a row's first null field to null.

    Fields are fitted in order, so a row dropped for one field doesn't count towards later fields.
    """
    masked_cols = {}
    for i, name in enumerate(fields[1:], start=1):
        is_dropped = " OR ".join(
            f"{previous_field} IS NULL" for previous_field in fields[:i]
        )
        masked_cols[name] = expr(f"if({is_dropped}, NULL, {name})")
    return df.withColumns(masked_cols)


def unpivot_categories(
    df: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per value that counts towards a vocabulary, retaining ``keep`` columns."""
    masked = mask_after_first_null(df, fields)
    unpivoted = masked.unpivot(list(keep), list(fields), "field_name", "category")
    return unpivoted.filter("category IS NOT NULL")


def count_categories(
    df: DataFrame, fields: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Build the vocabulary table for each ``by`` group, with value counts in ``n_rows``."""
    unpivoted = unpivot_categories(df, fields, by)
    return unpivoted.groupBy(*by, "field_name", "category").agg(
        expr("count(*) AS n_rows")
    )


def rank_categories(
    table: DataFrame, order: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based ``category_index`` and the field's ``n_categories``, at any cardinality."""
    with_ones = table.withColumn("one", lit(1))
    return with_running_totals(
        with_ones, [*by, "field_name"], order, ["one"]
    ).selectExpr(
        *table.columns,
        "int(running_one - 1) AS category_index",
        "int(total_one) AS n_categories",
    )


def fetch_vocabularies(
    table: DataFrame, fields: Sequence[str], order: Ordering, max_values: int
) -> Vocabularies | None:
    """Collect each field's values in order, or return None if the total exceeds ``max_values``."""
    rows = table.orderBy(*order).select("field_name", "category").take(max_values + 1)
    if len(rows) > max_values:
        return None
    return [[row.category for row in rows if row.field_name == name] for name in fields]


def index_categories(
    df: DataFrame, fields: Sequence[str], table: DataFrame, order: Ordering
) -> DataFrame:
    """Index categories inline or by join, depending on vocabulary size, and drop unmatched rows."""
    vocabularies = fetch_vocabularies(table, fields, order, MAX_INLINE_VALUES)
    if vocabularies is None:
        indexed = look_up_by_join(df, fields, rank_categories(table, order))
    else:
        indexed = look_up_in_lists(df, fields, vocabularies)
    return indexed.filter(is_indexed(fields))


def is_indexed(fields: Sequence[str]) -> Column:
    """Return a condition that is true when every field has a non-null index."""
    return expr(" AND ".join(f"{name}_index IS NOT NULL" for name in fields))


def build_ranked_vocabulary_table(
    spark: SparkSession, fields: Sequence[str], vocabularies: Vocabularies
) -> DataFrame:
    """Build a ranked vocabulary table from one list of values per field."""
    rows = [
        (name, value, index, len(values))
        for name, values in zip(fields, vocabularies)
        for index, value in enumerate(values)
    ]
    return create_small_dataframe(spark, rows, _RANKED_SCHEMA)


def look_up_in_lists(
    df: DataFrame, fields: Sequence[str], vocabularies: Vocabularies
) -> DataFrame:
    """Look up category indexes in one list per field. Supports streaming DataFrames."""
    if sum(map(len, vocabularies)) > MAX_INLINE_VALUES:
        return look_up_by_join(
            df,
            fields,
            build_ranked_vocabulary_table(df.sparkSession, fields, vocabularies),
        )

    exprs = []
    for i, name in enumerate(fields):
        position = f"nullif(int(array_position(_lists[{i}], {name})), 0)"
        exprs += [
            f"{position} - 1 AS {name}_index",
            f"size(_lists[{i}]) AS {name}_size",
        ]
    with_lists = df.withColumn(
        "_lists", runtime_parameter(vocabularies, "array<array<string>>")
    )
    return with_lists.selectExpr("* EXCEPT (_lists)", *exprs)


def look_up_by_join(
    df: DataFrame,
    fields: Sequence[str],
    ranked_table: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Look up indexes by joining a ranked table of any size, with a vocabulary per ``by`` group."""
    lookup, join = prepare_lookup(ranked_table)
    for name in fields:
        indexes = lookup.filter(col("field_name") == name).select(
            struct(*by, "category").alias("_key"),
            col("category_index").alias(f"{name}_index"),
            col("n_categories").alias(f"{name}_size"),
        )
        df = join(df, indexes, struct(*by, col(name).alias("category")))
    return df
