"""Test language identification: Viterbi optimality, held-out accuracy and mixed-language texts."""

import random
import zlib

import numpy as np
import pytest

from riskstream.llm.jobs import detect_document_languages
from riskstream.llm.language import identify_languages, train_language_model
from riskstream.llm.viterbi import decode_best_spans
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    read_stored_rows,
)
from tests.support import spark_rows

# Syllables for three synthetic languages, one of them in Cyrillic.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu"],
    "bb": ["sch", "ung", "er", "ö"],
    "cc": ["да", "жи", "ло"],
}


def generate_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, generate_language_text(lang, 500 - 100 * n, seed=1))
        for n, lang in enumerate(SYLLABLES)
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("ee", "123")]
    return train_language_model(
        create_small_dataframe(spark, rows, "lang string, text string").repartition(2)
    )


@pytest.mark.parametrize("penalty", [0, 7, 40, 10_000])
def test_decoded_path_score_matches_reference_viterbi(penalty):
    rng = np.random.default_rng(penalty)
    scores = rng.integers(-9, 1, size=(3, 2_000), dtype=np.int32)
    is_text_start = np.isin(np.arange(2_000), [0, 1, 128, 700, 1_999])

    starts, labels = decode_best_spans(scores, is_text_start, penalty)

    best_scores = np.zeros(3)
    for i in range(2_000):
        best_scores = (
            np.maximum(
                best_scores, best_scores.max() - (0 if is_text_start[i] else penalty)
            )
            + scores[:, i]
        )
    path = np.repeat(labels, np.diff(starts, append=2_000))
    n_switches = np.count_nonzero(~is_text_start[starts])
    assert (
        scores[path, np.arange(2_000)].sum() - penalty * n_switches == best_scores.max()
    )
    assert set(np.flatnonzero(is_text_start)) <= set(starts)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir, "documents")
    }

    rows = spark_rows(detect_document_languages(spark, sample_dir))

    assert len(rows) == len(true_labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_splits_spans_on_passages_and_script_changes_but_not_same_script_loanwords(
    spark, model
):
    main_text = (
        f"{generate_language_text('aa', 30)} schung {generate_language_text('aa', 9)}"
    )
    passage = generate_language_text("bb", 12).upper()
    loanword = "жило"
    text = f"😀 {main_text}. ({passage})\n{loanword}!"

    (row,) = spark_rows(identify_languages(documents(spark, [(1, text)]), model))

    spans = [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ]
    assert spans == [("aa", main_text), ("bb", passage), ("cc", loanword)]
    letter_counts = [
        len(part.replace(" ", "")) for part in (main_text, passage, loanword)
    ]
    assert (row["lang_pred"], row["score"]) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "12 \N{COMBINING ACUTE ACCENT}",
        "שלום",
        generate_language_text("bb", 100_000),
    ]

    rows = spark_rows(
        identify_languages(documents(spark, [(None, text) for text in texts]), model)
    )

    assert model.languages == ("aa", "bb", "cc") and len(rows) == len(texts)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter
    predictions = {row["text"]: row["lang_pred"] for row in rows}
    assert [predictions[text] for text in texts[-2:]] == ["aa", "bb"]
    assert_colliding_columns_preserved(rows)


def test_predicts_undetermined_without_training_data(spark, empty_corpus):
    empty_model = train_language_model(
        create_small_dataframe(spark, [], "lang string, text string")
    )

    (row,) = spark_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_model)
    )

    assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])
    assert detect_document_languages(spark, empty_corpus).collect() == []
