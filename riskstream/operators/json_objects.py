"""Parse JSON objects against a schema, distinguishing malformed JSON from type mismatches.

``from_json`` alone ignores trailing content after the first object, and reports truncated input
and type mismatches in the same way. Each payload is therefore parsed inside an envelope::

    {"<items>": [<payload>, {"<end>": true}]}

Both keys are random, so a payload cannot close the envelope and spoof the rest of it. A complete
object is the only item before the end marker. The few payloads that pass this check but are still
flagged as corrupt are reparsed with an all-string schema, which can fail only on syntax errors.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    expr,
    from_json,
    inline,
    json_object_keys,
    map_keys,
    struct,
)

_ITEMS, _END = (f"{prefix}{secrets.token_hex(8)}" for prefix in "ie")
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "flawed_text",
}


def parse_objects(
    df: DataFrame, payload_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse a string or binary payload into a column for each of ``fields`` (name to DDL type).

    Missing, null and wrongly typed fields become null without affecting other fields. Duplicate
    keys use the last value. ``is_object`` is true if the payload is one complete UTF-8 JSON object;
    otherwise all fields are null. ``has_wrong_type`` is true if a type mismatch nulled any value.
    """
    # Catalyst inlines a projection into downstream filters, which would parse the payload once
    # per field reference. Wrapping the expression in a generator prevents this.
    envelope = _parse_envelope(_wrap_in_envelope(payload_col), fields)
    is_complete = f"size(_first.{_ITEMS}) = 2 AND get(_first.{_ITEMS}, 1).{_END}"
    typed_object = expr(f"if({is_complete}, get(_first.{_ITEMS}, 0), NULL) AS _typed")
    corrupt_record = expr(f"if({is_complete}, _first.flawed_text, NULL)")
    string_envelope = _parse_envelope(
        corrupt_record, dict.fromkeys(fields, "string")
    ).alias("_text")
    parsed = df.select("*", explode(array(envelope)).alias("_first")).select(
        "*", inline(array(struct(typed_object, string_envelope)))
    )

    is_object = "_typed IS NOT NULL AND _text.flawed_text IS NULL"
    values = {name: _last_value(name, data_type) for name, data_type in fields.items()}
    type_mismatches = (
        f"({_last_text(name)} IS NOT NULL AND {values[name]} IS NULL)"
        for name in fields
    )
    return parsed.selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(
            f"if({is_object}, {value}, NULL) AS `{name}`"
            for name, value in values.items()
        ),
        f"{is_object} AS is_object",
        f"{is_object} AND ({' OR '.join(type_mismatches)}) AS has_wrong_type",
    )


def field_names(payload_col: str) -> Column:
    """Return the distinct top-level keys of a JSON object payload."""
    text = expr(f"string({payload_col})")
    # ``json_object_keys`` skips the values and is faster, but it rejects unquoted NaN or Infinity.
    members = from_json(text, "map<string, string>", _JSON_OPTIONS)
    return array_distinct(coalesce(json_object_keys(text), map_keys(members)))


def _wrap_in_envelope(payload_col: str) -> Column:
    text = f"try_validate_utf8(string({payload_col}))"
    return expr(f"""concat('{{"{_ITEMS}":[', {text}, ',{{"{_END}":true}}]}}')""")


def _parse_envelope(text: Column, fields: Mapping[str, str]) -> Column:
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    schema = (
        f"{_ITEMS} array<struct<{fields_ddl}, {_END}: boolean>>, flawed_text string"
    )
    return from_json(text, schema, _JSON_OPTIONS)


def _last_text(name: str) -> str:
    """Return SQL for a field's last value as a string; null if the payload wasn't reparsed."""
    return f"get(_text.{_ITEMS}, 0).`{name}`"


def _last_value(name: str, data_type: str) -> str:
    """Return SQL for a field's typed value; null if its last occurrence has the wrong type."""
    typed_value = f"_typed.`{name}`"
    if data_type == "string":
        return typed_value
    last_value = f"""try_cast(btrim({_last_text(name)}, '"') AS {data_type})"""
    return f"if(_text IS NULL OR {last_value} = {typed_value}, {typed_value}, NULL)"
