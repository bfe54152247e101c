"""A small edge-case corpus and test helpers. All texts, pages and URLs are synthetic."""

import hashlib
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskstream.llm.tables import CORPUS_TABLES
from riskstream.sources.tables import create_small_dataframe

# Column names that operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key",
    "id",
    "words",
    "tokens",
    "position",
    "count",
    "digest",
    "row",
    "a.b c",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n \x0b\x0c",
    "one",
    "?! ... ---",
    "Ünïcode İstanbul ΣΑΣ 漢字かな 😀 e\u0301 no\xa0break \x00 end",
]


def generate_prose(seed: int, n_words: int, line_words: int = 10**9) -> str:
    """Generate random sentences that share no word sequences with those of other seeds."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    lines = (
        words[start : start + line_words] for start in range(0, n_words, line_words)
    )
    return "\n".join(" ".join(line) + "." for line in lines)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        pos = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[pos : pos + n_removed] = [f"edit{seed}x{edit}"] * n_added
    return " ".join(words)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) plus columns with colliding names."""
    return with_colliding_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string")
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    assert not any(name.startswith("_") for row in rows for name in row)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    benchmark_text = generate_prose(1, 30)
    article = generate_prose(2, 400, line_words=20)
    repeated_line = generate_prose(3, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article,
        apply_random_edits(article, 1, 2).replace("\n", " "),
        f"{generate_prose(4, 40)} {benchmark_text.upper().replace('É', 'é')} {generate_prose(5, 40)}",
        f"{generate_prose(6, 40)}\nHome | News | Contact\n{repeated_line}\nAll rights reserved.",
        f"{repeated_line}\n{generate_prose(7, 90)}\n{repeated_line}",
        "again " * 50,
        generate_prose(8, 30_000, line_words=500),
        f"{generate_prose(9, 25)} Two words {generate_prose(10, 25)}",
    ]
    docs = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    docs += [
        (None, generate_prose(11, 30), None, None, None),
        *[(99, generate_prose(12, 30), "de", "web", 0)] * 2,
    ]
    html = f"<p>{generate_prose(13, 30)}</p>"
    pages = [
        (5, "https://Shop.EXAMPLE.org/en/17?x=/es/", html),
        (2, "http://example.com/de/", html),
        (3, None, None),
        (None, "example.org/es/", ""),
    ]
    items = [
        (10, benchmark_text),
        (9, benchmark_text),
        (3, "two, WORDS"),
        (4, None),
        (5, "..."),
    ]
    return {"documents": docs, "pages": pages, "benchmark": items}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for table in CORPUS_TABLES:
        columns = dict(column.split() for column in table.schema.split(", "))
        schema = pa.schema(
            {
                name: data_type.replace("bigint", "int64")
                for name, data_type in columns.items()
            }
        )
        rows = [dict(zip(columns, row)) for row in tables.get(table.name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), table.path(str(data_dir)))
    return str(data_dir)


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_rows(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
        return connection.sql(sql).to_arrow_table().to_pylist()
