"""Literal columns for complex-typed constants, such as model weights."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import explode, from_json, lit


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array, map or struct literal of the given DDL type.

    The value is sent to the JVM as one JSON string, which Catalyst constant-folds during planning.
    """
    return from_json(lit(json.dumps(value)), data_type)


def runtime_parameter(value: list | tuple | dict, data_type: str) -> Column:
    """Build a constant that changes between batches. Must be selected as a top-level column.

    Numeric literals are inlined into generated code, so each new value would need recompilation
    and JIT warm-up. Generator output is treated as data, so the compiled code can be reused.
    """
    return explode(typed_literal([value], f"array<{data_type}>"))
