"""Small synthetic tables of edge cases and malformed records.

Each table is shuffled and written as several files. Batches cover specific cases: the first has
no valid records, one has a single record, one has no labels, and one has constant values.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskstream import loans
from riskstream.sources.tables import ALL_TABLES

# Shortly before 02:00 on the night daylight saving time starts in North America.
START = datetime(2025, 3, 9, 1, 30, tzinfo=UTC)

UNUSABLE = -3
BACKLOG = 2
SINGLE = 5
UNLABELLED = 10
CONSTANT = 11
LAST = 2**40
BATCH_SIZES = {
    UNUSABLE: 6,
    BACKLOG: 260,
    SINGLE: 1,
    UNLABELLED: 12,
    CONSTANT: 21,
    LAST: 180,
}

EDGE_CASE_STRINGS = [
    None,
    "",
    " RENT",
    "rent",
    "～",
    "\U0001f3e0",
    'it\'s \\ "x"\n',
    "é",
    "é",
]
EDGE_CASE_INTEGERS = [None, 0, -1, 2**31 - 1, -(2**31)]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -2.5]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"17",
    b"[]",
    b"\xff\xfe{",
    b"{'label': 1}",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(item) for name, item in _ARROW_TYPES.items()
}


def build_tables() -> dict[str, list[dict]]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "loan_messages": _messages(rng),
        "loan_applications": _applications(rng),
        "loan_requests": _requests(rng),
        "learner_rows": _learner_rows(rng),
        "output_files": _output_files(rng),
        "saved_models": _saved_models(rng),
        "category_levels": _category_levels(rng),
        "scorecard_rules": _scorecard_rules(),
        "events": _events(rng),
    }


def write(data_dir: Path, tables: dict[str, list[dict]], n_files: int = 3) -> str:
    """Write the tables as Parquet under ``data_dir`` and return its path."""
    schemas = {table.name: table.schema for table in ALL_TABLES}
    for name, rows in tables.items():
        columns = map(str.split, schemas[name].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        shuffled = random.Random(0).sample(rows, len(rows))
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            table = pa.Table.from_pylist(shuffled[part::n_files], schema)
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def make_clean_record(rng: random.Random) -> dict:
    """Generate a valid record in the publisher's message format."""
    record = {
        name: rng.choice(values) for name, values in loans.CATEGORY_VALUES.items()
    }
    income = rng.randint(12_000, 72_000)
    amount = rng.randint(1_000, 35_000)
    will_default = record[loans.PRIOR_DEFAULT] == "Yes" and amount / income > 0.2
    return record | {
        "timestamp": _random_timestamp(rng).replace(tzinfo=None).isoformat(),
        "application_id": rng.choice(
            ["hot", f"id-{rng.randrange(300)}", f"id-{rng.random()}"]
        ),
        loans.INCOME: income,
        loans.AMOUNT: amount,
        loans.RATE: round(rng.uniform(10, 20), 1),
        loans.RATIO: round(amount / income, 2),
        "label": int(will_default or rng.random() < 0.1),
    }


def make_clean_records(n_records: int) -> list[dict]:
    """Generate deterministic valid records with sequential ``record_id`` values."""
    rng = random.Random(3)
    return [
        make_clean_record(rng) | {"record_id": record_id}
        for record_id in range(n_records)
    ]


def _random_timestamp(rng):
    return START + timedelta(
        seconds=rng.randrange(7200), microseconds=rng.choice([0, 120000, 7])
    )


def _make_dirty_record(rng):
    edge_cases = {
        "string": EDGE_CASE_STRINGS,
        "int": EDGE_CASE_INTEGERS,
        "double": EDGE_CASE_DOUBLES,
    }
    record = make_clean_record(rng)
    for name, data_type in loans.MESSAGE_FIELDS.items():
        if rng.random() < 0.04:
            record[name] = rng.choice(edge_cases[data_type])
    if rng.random() < 0.1:
        record["timestamp"] = rng.choice(
            [
                "2025-03-09",
                "2025-02-30T01:00:00",
                "09/03/2025",
                "2025-03-09 02:10:00.5+02:00",
            ]
            + ["1969-12-31T23:59:59Z", "2025", "02:10:00", "now"]
        )
    return record


def _batched_records(rng):
    constant_record = make_clean_record(rng) | {loans.RATE: 14.3, loans.RATIO: 0.1}
    for batch_id, size in BATCH_SIZES.items():
        for _ in range(size):
            clean_records = {SINGLE: make_clean_record(rng), CONSTANT: constant_record}
            record = clean_records.get(batch_id, _make_dirty_record(rng))
            null_overrides = {
                UNUSABLE: {loans.INTENT: None},
                UNLABELLED: {"label": None},
            }
            yield batch_id, record | null_overrides.get(batch_id, {})


def _applications(rng):
    return [
        dict(
            record,
            record_id=7 * n - 50,
            batch_id=batch_id,
            timestamp_text=record["timestamp"],
        )
        for n, (batch_id, record) in enumerate(_batched_records(rng))
    ]


def _messages(rng):
    rows = []
    for n, (batch_id, record) in enumerate(_batched_records(rng)):
        value = json.dumps(record, ensure_ascii=n % 2 == 0).encode()
        if batch_id != SINGLE and rng.random() < 0.2:
            overrides = [
                {"label": "1"},
                {loans.AMOUNT: 1.5},
                {loans.RATE: [1]},
                {loans.HOME_OWNERSHIP: 7},
            ]
            overrides += [
                {loans.INCOME: 2**31},
                {"LABEL": 1, "": None, "more": {"label": 0}},
            ]
            mutated = json.dumps(record | rng.choice(overrides)).encode()
            truncated = value[: rng.randrange(len(value))]
            corrupt_payloads = [
                mutated,
                mutated,
                truncated,
                value + b" x",
                b"[" + value + b"]",
            ]
            value = rng.choice([*corrupt_payloads, rng.choice(MALFORMED_PAYLOADS)])
        key = (record["application_id"] or "").encode() or None
        rows.append(
            {
                "msg_offset": 2**33 + 3 * n,
                "batch_id": batch_id,
                "broker_time": START + timedelta(seconds=15 * n),
                "msg_key": rng.choice([key] * 7 + [None, b"", b"HOT"]),
                "msg_value": value,
            }
        )
    return rows


def _requests(rng):
    rows = []
    for n in range(400):
        received_at = (
            None
            if n % 40 == 0
            else _random_timestamp(rng) + timedelta(days=rng.choice([0, 0, 3]))
        )
        rows.append(
            _make_dirty_record(rng)
            | {"request_id": n * 2**32 - 9, "received_at": received_at}
        )
    return rows + rows[:25]


def _learner_rows(rng):
    rows = []
    for n, (batch_id, record) in enumerate(_batched_records(rng)):
        values = [float(rng.random() < 0.3) for _ in range(9)] + [
            rng.gauss(0, 1) for _ in range(4)
        ]
        values[9] += 2.0 if record["label"] == 1 else -1.0
        if batch_id == UNUSABLE or (batch_id != SINGLE and rng.random() < 0.1):
            values = rng.choice(
                [values[:12], [], [math.nan, *values[1:]], [-math.inf] * 13]
            )
        row = {
            "row_id": n,
            "batch_id": batch_id,
            "vec_size": len(values),
            "label": record["label"],
        }
        indices = [i for i, value in enumerate(values) if value] if n % 3 else None
        stored_values = values if indices is None else [values[i] for i in indices]
        rows.append(row | {"vec_indices": indices, "vec_values": stored_values})
    return rows + [
        rows[-1] | {"row_id": -1, "vec_size": 13, "vec_indices": [], "vec_values": []}
    ]


def _output_files(rng):
    invalid_metrics = [
        None,
        "",
        '{"model_id": 1',
        '{"model_id": "1", "accuracy": 1}',
        '{"model_id": 1}',
    ]
    invalid_metrics += [
        '{"model_id": 1.0, "accuracy": 1}',
        '{"model_id": 1, "accuracy": "NaN"}',
    ]
    invalid_paths = [
        "metrics/batch_1_metrics.json\n",
        "Metrics/batch_1_metrics.json",
        "models/model.bin",
    ]
    invalid_paths += ["models/model_1_batch_2xbin", "metrics/batch__metrics.json"]
    rows = []
    for write_id in range(0, 1500, 5):
        batch_id = rng.randrange(25)
        model_id = rng.randrange(3)
        metrics = {
            "batch_id": 99,
            "model_id": model_id,
            "accuracy": rng.choice([0, 0.5, 0.75]),
        }
        text = rng.choice(
            [json.dumps(metrics, indent=2)] * 4 + [rng.choice(invalid_metrics)]
        )
        paths = [
            f"metrics/batch_{batch_id:02}_metrics.json",
            f"models/model_{model_id}_batch_{batch_id}.bin",
        ]
        rows.append(
            {
                "write_id": write_id,
                "run_id": rng.choice([1, 1, 1, 2, rng.randrange(3, 9)]),
                "file_path": rng.choice(paths * 5 + [rng.choice(invalid_paths)]),
                "written_at": START
                + timedelta(seconds=write_id // 10 + rng.randrange(3)),
                "file_text": text,
            }
        )
    return rows + rows[::7]


def _saved_models(rng):
    rows = []
    saved_at_minutes = {1: 20, 2: 60, 3: 40, 5: 70, 9: 90, 10: 90, 11: 100}
    for model_id, minutes in saved_at_minutes.items():
        homes, intents, priors = (
            rng.sample(v, len(v)) for v in loans.CATEGORY_VALUES.values()
        )
        homes = EDGE_CASE_STRINGS[1:] + homes if model_id > 5 else homes
        priors = ["Yes"] if model_id == 3 else priors
        n_features = len(homes) + len(intents) + len(priors) + 1
        is_complete = model_id not in (5, 11)
        rows.append(
            {
                "model_id": model_id,
                "source_batch_id": 2**41 + model_id,
                "saved_at": START + timedelta(minutes=minutes),
                "is_complete": is_complete,
                "rows_seen": 10**9 * model_id,
                "home_values": homes,
                "intent_values": intents,
                "prior_values": priors if is_complete else [None, "No", "No"],
                "means": [40_000.0, 18_000.0, 15.0, 0.5],
                "stddevs": [17_000.0, 9_000.0, 0.0 if model_id > 9 else 2.9, 0.4],
                "weights": [
                    rng.gauss(0, 1) for _ in range(n_features if is_complete else 2)
                ],
                "intercept": rng.gauss(0, 1),
            }
        )
    return rows


def _category_levels(rng):
    levels = loans.CATEGORY_VALUES | {loans.PRIOR_DEFAULT: ["Yes"]}
    levels[loans.HOME_OWNERSHIP] = [*levels[loans.HOME_OWNERSHIP], "", "NEVER SEEN"]
    pairs = [(name, value) for name, values in levels.items() for value in values]
    return [
        {
            "level_id": -n,
            "field_name": name,
            "level_index": 5 * rng.randrange(3),
            "category": value,
        }
        for n, (name, value) in enumerate(pairs)
    ]


def _scorecard_rules():
    rules = [
        (1, loans.RATE, "gt", 15.0, None, 2**31 - 1),
        (1, loans.RATE, "gt", -math.inf, None, 2**31 - 1),
        (1, loans.RATIO, "lt", math.inf, ["x"], -4),
        (
            1,
            loans.HOME_OWNERSHIP,
            "in",
            1.0,
            ["RENT", None, "RENT", *EDGE_CASE_STRINGS[4:]],
            3,
        ),
        (2, loans.RATE, "lt", math.nan, None, 1),
        (2, loans.INCOME, "lt", None, None, 1),
        (2, loans.INCOME, "in", None, ["0"], 1),
        (2, loans.HOME_OWNERSHIP, "gt", 0.0, ["RENT"], 1),
        (2, loans.INTENT, "in", None, [], 1),
        (2, loans.INTENT, "in", None, None, 1),
        (2, "label", "gt", 0.0, None, 1),
        (2, "no such field", "lt", 9.0, None, 1),
        (2**35, loans.AMOUNT, "ge", 0.0, None, 1),
        (2**35, loans.AMOUNT, "lt", 0.5, None, 0),
    ]
    columns = (
        "scorecard_id",
        "field_name",
        "comparison",
        "threshold",
        "match_values",
        "points",
    )
    return [dict(zip(columns, rule), rule_id=n) for n, rule in enumerate(rules)]


def _events(rng):
    return [
        {
            "event_id": rng.randrange(-200, 600),
            "ts": rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
        }
        for _ in range(900)
    ]
