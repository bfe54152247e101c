"""Test the corpus pipeline end to end, and individual stages on unfiltered input."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskstream.llm.jobs import VOCABULARY_FILE
from riskstream.llm.tables import DOCUMENTS
from riskstream.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    build_edge_case_tables,
    generate_prose,
    sha256,
    with_colliding_columns,
)
from tests.support import spark_rows


def test_pipeline_applies_every_stage(spark, awkward_corpus):
    input_texts = {
        doc_id: text for doc_id, text, *_ in build_edge_case_tables()["documents"]
    }
    tokenizer = Tokenizer.from_str(Vocabulary.load(VOCABULARY_FILE).definition)

    rows = spark_rows(corpus_pipeline.run(spark, awkward_corpus))

    unchanged = {doc_id: input_texts[doc_id] for doc_id in (6, 13, 99, None)}
    trimmed = {
        10: f"{generate_prose(6, 40)}\n{generate_prose(3, 12)}",
        11: generate_prose(7, 90),
    }
    decoded = {row["doc_id"]: tokenizer.decode(row["token_ids"]) for row in rows}
    assert decoded == unchanged | trimmed and len(rows) == len(decoded)
    assert all(row["decoded_sha256"] == sha256(decoded[row["doc_id"]]) for row in rows)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality_rules", [0, 1, 2, 3, 4, 5, 12]),
        ("line_dedup", [7]),
        ("minhash_near_dedup", [1, 7, 8, 99]),
        ("benchmark_decontamination", [9, 14]),
    ],
)
def test_stage_drops_expected_documents_from_unfiltered_input(
    spark, awkward_corpus, name, removed
):
    docs = DOCUMENTS.read(spark, awkward_corpus)

    result = dict(corpus_pipeline.STAGES)[name](
        spark, with_colliding_columns(docs), awkward_corpus
    )

    remaining = [row["doc_id"] for row in spark_rows(result)]
    assert result.dtypes == docs.dtypes
    assert sorted(remaining + removed, key=str) == sorted(
        (row[0] for row in docs.collect()), key=str
    )
