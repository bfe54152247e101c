"""Test that winnowing matches a brute-force sliding-window search. All texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from riskstream.llm.decontamination import find_contamination, winnow
from riskstream.llm.tables import BENCHMARK
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import spark_rows


def run_contamination_search(spark, docs, items, **options) -> list[dict]:
    benchmark_df = with_colliding_columns(
        create_small_dataframe(spark, items, BENCHMARK.schema)
    )
    return spark_rows(
        find_contamination(documents(spark, docs), benchmark_df, **options)
    )


@pytest.mark.parametrize(("gram_words", "shortest"), [(5, 7), (2, 10), (10, 4)])
def test_hits_match_brute_force_search(spark, no_broadcasts, gram_words, shortest):
    rng = random.Random(gram_words)

    def generate_text(n_words: int) -> str:
        return " ".join(rng.choices("aab", k=n_words))

    items = [(n, generate_text(shortest + n)) for n in range(9)] + [(9, "a " * 12)]
    docs = [(n, generate_text(rng.randrange(70))) for n in range(200)] + [
        (200, "a " * 40)
    ]

    results = run_contamination_search(spark, docs, items, gram_words=gram_words)

    assert len(results) == len(docs)
    for row in results:
        words, hits, item_ids = row["text"].split(), set(), set()
        for item_id, item in ((item_id, item.split()) for item_id, item in items):
            window_size = min(len(item), 10)
            windows = [
                item[i : i + window_size] for i in range(len(item) - window_size + 1)
            ]
            for i in (
                i for i in range(len(words)) if words[i : i + window_size] in windows
            ):
                hits.update(range(i, i + window_size))
                item_ids.add(item_id)
        span_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (span_positions, row["n_hit"], row["item_ids"]) == (
            sorted(hits),
            len(hits),
            sorted(item_ids),
        )
        assert (row["n_words"], row["contaminated"]) == (len(words), bool(hits))


def test_flags_ten_word_overlap_but_not_nine(spark):
    item_words = generate_prose(0, 30).split()
    texts = [
        " ".join(item_words[7:17]),
        f"{generate_prose(1, 5)} {'-'.join(item_words[20:]).title()}",
        " ".join(item_words[:9]),
    ]
    texts = [text.replace("É", "é") for text in texts]

    results = run_contamination_search(
        spark,
        [(None, text) for text in texts * 2 + EDGE_CASE_TEXTS],
        [(None, " ".join(item_words))],
    )

    assert sorted(row["text"] for row in results if row["contaminated"]) == sorted(
        texts[:2] * 2
    )
    assert len(results) == 12 and {row["n_hit"] for row in results} == {0, 10}
    assert not any(row["item_ids"] for row in results)
    assert_colliding_columns_preserved(results)


def test_winnowing_density_is_about_two_sevenths(spark):
    hashes = transform(sequence(lit(1), lit(7_000)), lambda n: xxhash64(n))
    (n_fingerprints,) = (
        spark.range(1)
        .select(explode(array(hashes)))
        .select(size(winnow(col("col"), 6)))
        .first()
    )
    assert 1_900 < n_fingerprints < 2_100
