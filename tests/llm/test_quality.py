"""Test line-level and document-level quality filters. All text, including spam, is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import col, lit

from riskstream.llm.quality import QualityRules, first_failed_rule, evaluate_quality
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
)
from tests.support import physical_plan, spark_rows

EXPECTED_RULE_BY_LINE = {
    "A plain sentence.": None,
    "It ended. Then a word": None,
    "He said “yes!”": None,
    "これは文です。": None,
    "Either a | b or the whole of c | d will do for this purpose here.": None,
    "Really?! That was far more than anyone had asked for.": None,
    f"{generate_prose(0, 60)} The privacy policy was the subject of the trial.": None,
    " \t": None,
    "Home | News | Contact.": "navigation",
    "Start » Shop » Shoes": "navigation",
    "Copyright 2020. ALL RIGHTS RESERVED.": "boilerplate",
    "a heading without a mark": "punctuation",
    "buy### now$$$ cheap.": "punctuation",
}


def test_reports_first_failed_rule_per_line(spark):
    lines = create_small_dataframe(
        spark, [(line,) for line in EXPECTED_RULE_BY_LINE], "line string"
    )
    evaluated = lines.select("line", first_failed_rule(col("line"), QualityRules()))
    assert dict(evaluated.collect()) == EXPECTED_RULE_BY_LINE


def test_removes_failing_lines_and_rejects_documents_above_loss_threshold(spark):
    article = generate_prose(1, 30)
    menu = " | ".join(generate_prose(2, 60).split())
    rows = [
        (0, f"Home | News | Contact\n{article}\n\nTerms of use."),
        (1, f"{article}\n{menu}"),
    ]

    cleaned, rejected = spark_rows(evaluate_quality(documents(spark, rows)), "doc_id")

    assert cleaned["kept"] and cleaned["clean_text"] == f"{article}\n"
    assert cleaned["removed_lines"] == [
        {"line_no": 0, "rule": "navigation"},
        {"line_no": 3, "rule": "boilerplate"},
    ]
    assert not rejected["kept"] and not rejected["base_failed"]
    assert rejected["lost_share"] == len(menu) / len(menu + article)


def test_thresholds_are_inclusive(spark):
    repeated = generate_prose(3, 15)
    texts = [
        generate_prose(4, 20),
        generate_prose(4, 19),
        *(f"{repeated} {generate_prose(5, n)} {repeated}" for n in (70, 69)),
    ]

    evaluated = spark_rows(
        evaluate_quality(documents(spark, list(enumerate(texts)))), "doc_id"
    )

    assert [row["kept"] for row in evaluated] == [True, False, True, False]


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(300)]

    for row in spark_rows(evaluate_quality(documents(spark, list(enumerate(texts))))):
        words = row["text"].split()
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(ngrams)
        covered = {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
        assert row["n_repeat_words"] == len(covered)


def test_rejects_edge_case_texts_and_preserves_other_columns(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]).withColumn(
        "kept", lit("old")
    )

    evaluated = spark_rows(evaluate_quality(docs))

    assert [(row["base_failed"], row["kept"]) for row in evaluated] == [
        (True, False)
    ] * 12
    assert_colliding_columns_preserved(evaluated)


def test_filtering_on_kept_does_not_shuffle_or_reevaluate_rules(spark, sample_corpus):
    evaluated = evaluate_quality(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
    )

    base_plan = physical_plan(evaluated)
    filtered_plan = physical_plan(evaluated.filter("kept"))

    assert "Exchange" not in filtered_plan and filtered_plan.count(
        "navigation"
    ) == base_plan.count("navigation")
