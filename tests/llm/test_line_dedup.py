"""Test line deduplication against a brute-force pairwise comparison. All texts are synthetic."""

import random
from fractions import Fraction

import pytest

from riskstream.llm import line_dedup, set_join
from riskstream.llm.jobs import deduplicate_document_lines
from riskstream.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_prose,
    read_stored_rows,
)
from tests.support import spark_rows


def brute_force_line_dedup(
    rows, threshold: str = "0.8", shingle_words: int = 5
) -> list[tuple[str, list[int]]]:
    """Return the deduplicated text and removed line numbers for each row, in input order."""
    (numerator, denominator), seen, results = (
        Fraction(threshold).as_integer_ratio(),
        [],
        [],
    )
    for _, text in rows:
        retained_lines, removed_lines = [], []
        for line_number, line in enumerate(text.split("\n")):
            words = line.split()
            shingles = {
                tuple(words[i : i + shingle_words])
                for i in range(max(len(words) - shingle_words + 1, 1))
            }
            candidates = (other for other in seen if not shingles.isdisjoint(other))
            if words and any(
                denominator * len(shingles & other) >= numerator * len(shingles | other)
                for other in candidates
            ):
                removed_lines.append(line_number)
            else:
                retained_lines.append(line)
            seen.append(shingles)
        results.append(("\n".join(retained_lines), removed_lines))
    return results


def collect_dedup_results(df) -> list[tuple[str, list[int]]]:
    return [(row["text"], row["removed_lines"]) for row in spark_rows(df, "doc_id")]


def test_matches_brute_force_on_sample_corpus(spark, sample_corpus):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_corpus, "documents")
    )
    assert collect_dedup_results(
        deduplicate_document_lines(spark, sample_corpus)
    ) == brute_force_line_dedup(rows)


def test_matches_brute_force_near_similarity_threshold(spark, no_broadcasts):
    rng = random.Random(0)
    originals = [
        generate_prose(seed, n_words)
        for seed, n_words in enumerate([3, 8, 9, 30, 49, 60, 120])
    ]
    lines = [
        apply_random_edits(rng.choice(originals), rng.randrange(99), rng.randrange(3))
        for _ in range(600)
    ]
    rows = [(n, "\n".join([*lines[4 * n : 4 * n + 4], " "])) for n in range(150)]

    assert collect_dedup_results(
        dedup_lines(documents(spark, rows))
    ) == brute_force_line_dedup(rows)


def test_matches_brute_force_when_all_tokens_are_frequent(spark, monkeypatch):
    monkeypatch.setattr(set_join, "WAVE_GROWTH", 4)
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 9))))
        for n in range(500)
    ]

    result_df = dedup_lines(documents(spark, rows), threshold=0.6, shingle_words=1)

    assert collect_dedup_results(result_df) == brute_force_line_dedup(rows, "0.6", 1)


def test_deduplicates_lines_sharing_only_a_hot_token(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_HOT_TOKEN_SAMPLE", 1.0)
    rows = [(n, f"hot own{n}" if n % 3 else f"own{n} alone{n}") for n in range(60)]

    result_df = dedup_lines(documents(spark, rows), threshold=0.3, shingle_words=1)

    assert collect_dedup_results(result_df) == brute_force_line_dedup(rows, "0.3", 1)


def test_near_duplicate_cluster_needs_about_one_comparison_per_line(spark, monkeypatch):
    pair_counts = []
    original_verify = set_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.select("id", "later").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    rows = [(n, f"{generate_prose(0, 60)} visit{n}") for n in range(1_000)]

    removed_lines = [
        line_numbers
        for _, line_numbers in collect_dedup_results(
            dedup_lines(documents(spark, rows))
        )
    ]

    assert removed_lines == [[]] + [[0]] * 999 and sum(pair_counts) < 2_000


def test_handles_edge_case_and_duplicate_rows(spark):
    line = generate_prose(0, 10)
    long_line = generate_prose(1, 30_000)
    rows = [(7, text) for text in EDGE_CASE_TEXTS] + [
        (None, line),
        (None, line),
        (1, f"\n{line}\n\nend"),
    ]
    rows += [(2, long_line), (3, apply_random_edits(long_line, 0, 100))]

    results = spark_rows(dedup_lines(documents(spark, rows)))

    expected = [*EDGE_CASE_TEXTS, line, line, "\n\nend", long_line, ""]
    assert sorted(map(repr, (row["text"] for row in results))) == sorted(
        map(repr, expected)
    )
    assert_colliding_columns_preserved(results)


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), threshold)
