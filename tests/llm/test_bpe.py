"""Test BPE encoding and decoding against the tokenizers library on whole synthetic texts."""

import json
import mmap
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from riskstream.llm import bpe
from riskstream.llm.jobs import (
    VOCABULARY_FILE,
    compute_token_digests,
    tokenize_and_verify,
)
from riskstream.llm.vocabulary import Vocabulary
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    sha256,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, spark_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, tokenizer):
    def compute_digests(doc: dict) -> dict:
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        return {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids))),
            "decoded_sha256": sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        }

    expected = [
        compute_digests(doc) for doc in read_stored_rows(corpus_dir, "documents")
    ]
    assert_same_rows(spark_rows(compute_token_digests(spark, corpus_dir)), expected)


@pytest.mark.parametrize("n_frequent", [0, 300, 2**18])
def test_token_ids_are_independent_of_chunking_and_lookup_size(
    spark, no_broadcasts, monkeypatch, vocabulary, tokenizer, n_frequent
):
    monkeypatch.setattr(bpe, "_PORTION_WORDS", 1_000)
    rng = random.Random(n_frequent)
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    # Unicode edge cases, including a former whitespace character and recently added letters.
    rare_chars = [
        chr(codepoint)
        for codepoint in (0x0301, 0x180E, 0x200B, 0x0870, 0xA7C0, 0x11F04)
    ]
    parts = [
        *" " * 12,
        *"\n\n''.,a1é漢😀",
        "s",
        "ll",
        "the",
        "<|endoftext|>",
        "<|",
        *rare_chars,
    ]
    texts = [
        "".join(rng.choices(parts * 3 + whitespace, k=rng.randrange(30)))
        for _ in range(2_000)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_prose(0, 30_000), "ab" * 20_000, " " * 5_000]
    rows = [(n % 7 or None, text) for n, text in enumerate(texts)]

    docs_df = documents(spark, rows + rows[:50]).selectExpr("*", "text AS original")
    encoded = spark_rows(bpe.encode_texts(docs_df, vocabulary, n_frequent))

    assert len(encoded) == len(rows) + 50
    for row in encoded:
        assert (
            row["token_ids"]
            == tokenizer.encode(row["original"] or "", add_special_tokens=False).ids
        )
    assert_colliding_columns_preserved(encoded)


def test_long_texts_are_chunked_before_python_udf(
    spark, monkeypatch, vocabulary, tokenizer
):
    original_number_words = bpe._number_words

    def number_words_with_limit(rows, frequent):
        if max(map(len, rows)) > 1_000:
            raise MemoryError("a batch of such rows grows with the length of the texts")
        return original_number_words(rows, frequent)

    monkeypatch.setattr(bpe, "_number_words", number_words_with_limit)
    parts = [*" " * 6, *"\n\t\xa0\u3000'.,a1é漢😀", "'s", "the", "<|endoftext|>"]
    texts = [
        generate_prose(0, 5_000),
        "".join(random.Random(0).choices(parts, k=200_000)),
    ]
    docs_df = documents(spark, [*enumerate(texts)] * 2)

    encoded = spark_rows(bpe.encode_texts(docs_df, vocabulary, 300), "doc_id")

    assert [row["doc_id"] for row in encoded] == [0, 0, 1, 1]
    for row in encoded:
        expected = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["token_ids"] == expected


@pytest.mark.parametrize("dropped", [[], ["token_ids"]])
def test_round_trip_uses_one_python_worker_per_task(
    spark, no_broadcasts, vocabulary, dropped
):
    result_df = tokenize_and_verify(
        documents(spark, [(1, generate_prose(0, 20))]), vocabulary
    ).drop(*dropped)

    last_stage = physical_plan(result_df).split("Exchange")[0]

    assert last_stage.count("ArrowEvalPython") == 1


def test_worker_does_not_leak_memory_across_tasks(vocabulary):
    words = generate_prose(0, 10_000).split()

    def measure_rss_after(n_tasks: int) -> int:
        for _ in range(n_tasks):
            encode = bpe._load_word_tokenizer(vocabulary.definition).encode
            assert all(encode(word).ids for word in words)
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    baseline_rss = measure_rss_after(5)

    assert measure_rss_after(25) - baseline_rss < 25 * 2**20


def test_decoding_arbitrary_ids_matches_reference(
    spark, spark_conf, monkeypatch, vocabulary, tokenizer
):
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    monkeypatch.setattr(bpe, "_PORTION_PIECES", 500)
    rng = random.Random(0)
    random_byte_ids = [
        rng.choices(range(256), k=rng.randrange(9)) for _ in range(2_000)
    ]
    id_lists = [None, [], [None, 60_000], list(range(50_257)), *random_byte_ids]
    encoded_df = with_colliding_columns(
        create_small_dataframe(
            spark, [(ids,) for ids in id_lists], "token_ids array<int>"
        )
    )

    result_df = bpe.decode_tokens(encoded_df, vocabulary)

    decoded = spark_rows(result_df)
    assert len(decoded) == len(id_lists) and "Exchange hash" not in physical_plan(
        result_df
    )
    for row in decoded:
        ids = [token_id for token_id in row["token_ids"] or [] if token_id is not None]
        assert row["text"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert_colliding_columns_preserved(decoded)


def test_rejects_tokenizer_that_crosses_word_boundaries(vocabulary):
    spec = json.loads(vocabulary.definition)
    multiword_token = spec["added_tokens"][0] | {"content": "<two words>"}

    for override in (
        {"normalizer": {"type": "NFC"}},
        {"added_tokens": [multiword_token]},
    ):
        with pytest.raises(ValueError, match="word"):
            Vocabulary(json.dumps(spec | override))
