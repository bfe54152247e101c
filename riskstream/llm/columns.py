"""Adding computed columns to a caller's table, whatever its other columns are called."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    transform,
    xxhash64,
)


def document_text() -> Column:
    """The document's text; empty for null."""
    return coalesce("text", lit(""))


def document_key() -> Column:
    """What tells documents apart and orders them, even where ids are null or repeated."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(document_text()).alias("text_hash")
    )


def record(**fields: Column) -> Column:
    """A struct of the named values."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression that is mentioned inside an array lambda is otherwise computed for each element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name() -> str:
    """A column name that the caller's table doesn't have."""
    return f"_{uuid.uuid4().int % 10**16:016d}"


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The struct passes through a generator. That keeps the optimizer from copying a costly
    expression into every filter and column that uses one of its fields.
    """
    name = temp_column_name()
    held = rows.withColumn(name, explode(array(fields)))
    names = held.schema[name].dataType.names
    return held.withColumns({field: col(name)[field] for field in names}).drop(name)


def with_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add columns derived from the row of ``table`` whose column ``key`` equals the given key.

    ``derive`` gets that row as a struct, which is null where the table has no such row.
    """
    key_name = temp_column_name()
    found = temp_column_name()
    values = struct(*(name for name in table.columns if name != "key"))
    side = table.select(col("key").alias(key_name), values.alias(found))
    joined = rows.join(side, key == col(key_name), "left")
    return joined.withColumns(derive(col(found))).drop(key_name, found)
