"""Tests for message parsing and validation, using synthetic valid and corrupted payloads."""

import json
import math
import random

import pytest

from riskstream import loans
from riskstream.operators.json_objects import field_names, parse_objects
from riskstream.operators.messages import validate_messages
from riskstream.sources.tables import create_small_dataframe
from tests.support import spark_rows

FIELDS = {"a": "int", "b": "string", "c": "double"}

# Maps each payload to its expected (a, b, c, has_wrong_type).
JSON_OBJECT_CASES = {
    b'{"a": 1, "b": "x", "c": 2}': (1, "x", 2.0, False),
    b' \n{"c": -1e3,\n "a": -2147483648} ': (-(2**31), None, -1000.0, False),
    b'{"A": 1, "more": {"a": 2}, "b": null}': (None, None, None, False),
    b'{"b": {"k": [1, true]}}': (None, '{"k":[1,true]}', None, False),
    b'{"b": 5, "c": Infinity}': (None, "5", math.inf, False),
    b'{"c": "-Infinity"}': (None, None, -math.inf, False),
    b'{"a": "7", "b": "x", "c": "2.5"}': (None, "x", None, True),
    b'{"a": [1, {"a": 2}], "b": "x"}': (None, "x", None, True),
    b'{"a": 1.0, "c": 1}': (None, None, 1.0, True),
    b'{"a": 1e2}': (None, None, None, True),
    b'{"a": 2147483648, "b": ""}': (None, "", None, True),
    b'{"a": "", "c": true, "b": "x"}': (None, "x", None, True),
    b'{"a": 1, "a": 2}': (2, None, None, False),
    b'{"a": "x", "a": 2}': (2, None, None, False),
    b'{"a": 1, "a": "x"}': (None, None, None, True),
    b'{"a": 1, "a": null}': (None, None, None, False),
    b'{"closed": false, "body": 1, "flawed_text": "x", "a": 1}': (1, None, None, False),
}

INVALID_PAYLOADS = [
    None,
    b"",
    b"null",
    b"plain text",
    b'"text"',
    b'[{"a": 1}]',
    b'{"a": 1, "b": "x"',
    b'{"a": 1, "b": "x',
    b'{"a": 1, "more": {"k": 1}',
    b'{"a": 1} {"a": 2}',
    b'{"a": 1}, {"a": 2}',
    b'{"a": 1}, "b": "x"',
    b'{"a": 1}}',
    b'{"a": 1,}',
    b"{'a': 1}",
    b'{"a": 1, "b": "\xff"}',
    b'{"a": 1, "b": "\\q"}',
    b'{"a": 1}],"x":[',
    b'{"a": 1}],"x":[{}',
    b'{"a": 1}],"closed":true} any junk',
    b'],"items":[{"a": 1}',
    b'{"a": 1},{}]}',
]

VALID_RECORD = {
    loans.INCOME: 30_000,
    loans.HOME_OWNERSHIP: "",
    loans.AMOUNT: 12_000,
    loans.INTENT: "something new",
    loans.RATE: 15.0,
    loans.RATIO: 0.4,
    loans.PRIOR_DEFAULT: "No",
    "label": 0,
}


@pytest.fixture(scope="module")
def parsed(spark):
    payloads_df = create_small_dataframe(
        spark,
        [(payload,) for payload in [*JSON_OBJECT_CASES, *INVALID_PAYLOADS]],
        "payload binary",
    )
    return {
        row["payload"]: row
        for row in spark_rows(parse_objects(payloads_df, "payload", FIELDS))
    }


@pytest.mark.parametrize("payload", JSON_OBJECT_CASES)
def test_invalid_field_does_not_affect_other_fields(parsed, payload):
    row = parsed[payload]
    assert row["is_object"]
    assert (row["a"], row["b"], row["c"], row["has_wrong_type"]) == JSON_OBJECT_CASES[
        payload
    ]


@pytest.mark.parametrize("payload", INVALID_PAYLOADS)
def test_malformed_or_non_object_payload_parses_to_nulls(parsed, payload):
    expected_flags = {"is_object": False, "has_wrong_type": False}
    assert (
        parsed[payload] == {"payload": payload} | dict.fromkeys(FIELDS) | expected_flags
    )


def test_parser_matches_python_json_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    fragments = [
        "",
        *'{}[]",:\\ 0.e-',
        "null",
        "NaN",
        '"a":',
        ',"a":3',
        ',"k":{}',
        ',"closed":true',
    ]
    payloads = []
    for _ in range(20_000):
        text = rng.choice(list(JSON_OBJECT_CASES)).decode()
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + rng.choice(fragments) + text[pos + rng.randrange(2) :]
        payloads.append((text,))

    rows = spark_rows(
        parse_objects(
            create_small_dataframe(spark, payloads, "text string"), "text", FIELDS
        )
    )

    def parse_with_python(text: str) -> tuple[bool, int | None]:
        try:
            value = json.loads(text).get("a")
        except (ValueError, AttributeError):
            return False, None
        return True, value if type(value) is int and -(2**31) <= value < 2**31 else None

    assert [
        row
        for row in rows
        if (row["is_object"], row["a"]) != parse_with_python(row["text"])
    ] == []


def test_field_names_are_distinct_and_top_level(spark):
    payloads = [
        ('{"a": 1, "A": null, "a": {"b": 2}}',),
        ('{"a": NaN, "": [1], "a": 2}',),
        ("{}",),
    ]
    names_df = create_small_dataframe(spark, payloads, "text string").select(
        field_names("text")
    )
    assert [row[0] for row in names_df.collect()] == [["a", "A"], ["a", ""], []]


def test_rejected_messages_keep_raw_bytes_and_first_failure_reason(spark):
    def make_message(overrides: dict) -> bytes:
        return json.dumps(VALID_RECORD | overrides).encode()

    payload_by_reason = {
        None: make_message({"timestamp": "junk", "unknown": [1]}),
        "empty": b"",
        "malformed": make_message({})[:-1],
        "wrong_type": make_message({"label": "1", loans.HOME_OWNERSHIP: None}),
        "missing_category": make_message(
            {loans.HOME_OWNERSHIP: None, loans.RATE: None}
        ),
        "bad_number": make_message({loans.RATE: math.nan, "label": 2}),
        "bad_label": make_message({"label": None}),
    }
    rows = [(b"\xffkey", payload) for payload in payload_by_reason.values()]

    accepted, *rejected = spark_rows(
        validate_messages(
            create_small_dataframe(spark, rows, "msg_key binary, msg_value binary")
        )
    )

    assert (
        accepted["verdict"] == "accepted" and accepted.items() >= VALID_RECORD.items()
    )
    assert [
        (r["verdict"], r["reason"], r["msg_key"], r["msg_value"]) for r in rejected
    ] == [
        ("refused", reason, b"\xffkey", payload)
        for reason, payload in payload_by_reason.items()
        if reason
    ]
