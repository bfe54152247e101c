"""Line-level quality filtering: remove failing lines, then reject documents that lost too much.

All rules are per-document Spark expressions, so they need no shuffle or Python UDF.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    transform,
    when,
)

from riskstream.llm.columns import document_text, let, record, with_struct_fields
from riskstream.llm.words import next_elements, shingle_hashes, split_on_whitespace

# Phrases typical of legal footers, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_SENTENCE_END_PATTERN = "[.!?…。！？؟۔।॥።։]"
_SYMBOL_RUN_PATTERN = "[#*$%&|<>!?=~^@]{2,}"
_MENU_SEPARATOR_PATTERN = " [|>»›•·](?= |$)"


@dataclass(frozen=True)
class QualityRules:
    """Line and document quality thresholds. Words are delimited by ASCII whitespace.

    A non-blank line fails with the first of these rules that applies:

    - ``navigation``: two or more menu separators, with a separator-to-word ratio of at least
      ``clutter_share``.
    - ``boilerplate``: at most ``boilerplate_chars`` characters long and contains one of
      ``boilerplate_phrases``, ignoring case.
    - ``punctuation``: no sentence-ending punctuation anywhere, or a ratio of symbol runs (such as
      ``###`` and ``!!``) to words of at least ``clutter_share``.

    A document is rejected if it has fewer than ``min_words`` words, if more than
    ``max_repeat_percent`` of them are in duplicate n-grams of ``repeat_window`` words, or if
    failing lines account for more than ``max_lost_share`` of its characters.
    """

    clutter_share: float = 0.25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    boilerplate_chars: int = 160
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality statistics, cleaned text and a ``kept`` flag to each document.

    Columns computed from the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` and
    ``base_failed`` (too short or too repetitive). Columns produced by cleaning: ``clean_text``,
    ``removed_lines`` (zero-based ``line_no`` and ``rule``), ``lost_share`` and ``kept``. A null or
    empty text gets 0 for every statistic and is rejected.
    """
    text = document_text()
    docs_with_stats = with_struct_fields(
        docs,
        let(
            split_on_whitespace(text),
            lambda words: _compute_text_stats(text, words, rules),
        ),
    )
    evaluated_lines = transform(
        split(text, "\n"),
        lambda line, index: record(
            line_no=index, rule=first_failed_rule(line, rules), text=line
        ),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        with_struct_fields(docs_with_stats, let(evaluated_lines, _clean_lines))
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("lost_share") <= rules.max_lost_share)
        )
    )


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes or is blank."""

    def has_high_density(pattern: str, min_count: int) -> Column:
        threshold = rules.clutter_share * size(split_on_whitespace(line))
        return let(
            regexp_count(line, lit(pattern)),
            lambda n: (n >= min_count) & (n >= threshold),
        )

    phrase_pattern = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    is_boilerplate = (length(line) <= rules.boilerplate_chars) & line.rlike(
        f"(?iu){phrase_pattern}"
    )
    return (
        when(~_has_word(line), lit(None).cast("string"))
        .when(has_high_density(_MENU_SEPARATOR_PATTERN, 2), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | has_high_density(_SYMBOL_RUN_PATTERN, 1),
            "punctuation",
        )
    )


def _has_word(line: Column) -> Column:
    return line.rlike(r"\S")


def _clean_lines(lines: Column) -> Column:
    passed = F.filter(lines, lambda line: line.rule.isNull())
    failed = F.filter(lines, lambda line: line.rule.isNotNull())
    removed_chars, total_chars = (
        length(array_join(subset.text, "")) for subset in (failed, lines)
    )
    return record(
        clean_text=array_join(passed.text, "\n"),
        removed_lines=transform(failed, lambda line: line.dropFields("text")),
        lost_share=when(size(failed) > 0, removed_chars / total_chars).otherwise(0.0),
    )


def _compute_text_stats(text: Column, words: Column, rules: QualityRules) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": let(F.filter(split(text, "\n"), _has_word), _count_duplicates),
        "n_repeat_words": _count_duplicate_ngram_words(words, rules.repeat_window),
    }
    return record(**{name: count.cast("long") for name, count in counts.items()})


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_duplicate_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(first_word: Column, start: Column) -> Column:
        return record(
            text=concat_ws(
                " ", first_word, *next_elements(words, start, ngram_size - 1)
            ),
            at=start,
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_text, next_text = (
                get(sorted_ngrams, index + offset).text for offset in (-1, 1)
            )
            return (ngram.text == prev_text) | (ngram.text == next_text)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).at)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(ngram_size))
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    ngrams = F.slice(transform(words, build_ngram), 1, size(words) - (ngram_size - 1))
    exact_count = let(
        let(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    return when(
        let(shingle_hashes(words, ngram_size), _count_duplicates) > 0, exact_count
    ).otherwise(0)
