"""Test sketches, edit distance and near-duplicate clustering against brute force on synthetic text."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from riskstream.llm import near_dedup
from riskstream.llm.alignment import within_edit_distance
from riskstream.llm.components import connected_components
from riskstream.llm.jobs import find_near_duplicates
from riskstream.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from riskstream.llm.order_minhash import compute_sketches
from riskstream.llm.staging import staging
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_prose,
    read_stored_rows,
)
from tests.support import spark_rows


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    offsets = row = np.arange(len(b) + 1)
    for i, item in enumerate(a, 1):
        costs = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (b != item)))
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def least_of_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_class_ids(rows) -> dict[int, int]:
    def hash_shingles(text: str) -> list[int]:
        words = re.findall(r"[^\W_]+", text.lower()) or [text]
        return [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]

    def is_match(a: list[int], b: list[int]) -> bool:
        return 5 * edit_distance(np.array(a), np.array(b)) <= max(len(a), len(b))

    shingles = {doc_id: hash_shingles(text) for doc_id, text in rows}
    sets = {doc_id: set(sequence) for doc_id, sequence in shingles.items()}
    candidates = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 4 * len(sets[a] & sets[b]) > len(sets[a])
    )
    return least_of_components(
        shingles, ((a, b) for a, b in candidates if is_match(shingles[a], shingles[b]))
    )


def collect_class_ids(df) -> dict[int, int]:
    rows = spark_rows(df)
    assert all(row["kept"] == (row["doc_id"] == row["class_id"]) for row in rows)
    return {row["doc_id"]: row["class_id"] for row in rows}


@pytest.mark.parametrize("n_symbols", [2, 4, 50])
def test_banded_edit_distance_is_exact_at_threshold(n_symbols):
    rng = np.random.default_rng(n_symbols)
    for _ in range(400):
        a = rng.integers(n_symbols, size=rng.integers(60))
        b = a[rng.random(len(a)) < rng.uniform(0.5, 1)]
        b = np.insert(
            b, rng.integers(len(b) + 1, size=12), rng.integers(n_symbols, size=12)
        )
        distance = edit_distance(a, b)
        assert within_edit_distance(a, b, distance) and not within_edit_distance(
            a, b, distance - 1
        )


def test_sketches_are_sensitive_to_order_and_repetition():
    text = np.random.default_rng(0).integers(2**62, size=1_000)
    variants = [
        text,
        text,
        text[:800],
        text[::-1],
        np.tile(text, 2),
        text[:1],
        text[:1],
    ]

    sketches = compute_sketches(
        np.concatenate(variants),
        np.array([len(variant) for variant in variants]),
        2_000,
        2,
    )

    identical_sim, truncated_sim, reversed_sim, repeated_sim = (
        sketches[1:5] == sketches[0]
    ).mean(axis=1)
    assert (identical_sim, reversed_sim) == (1, 0) and (
        sketches[5] == sketches[6]
    ).all()
    assert (truncated_sim, repeated_sim) == pytest.approx((0.8**2, 0.5**2), abs=0.04)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(12)] + [
        (150, n) for n in range(100, 200) if n != 150
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(50)]

    with staging(spark, "test") as materialize:
        edges_df = materialize(create_small_dataframe(spark, edges, "a long, b long"))
        labels = dict(connected_components(edges_df, materialize).collect())

    assert least_of_components(labels, labels.items()) == least_of_components(
        labels, edges
    )
    assert len(set(labels.values())) == len(
        set(least_of_components(labels, edges).values())
    )


def test_sample_corpus_clusters_match_brute_force(spark, sample_corpus):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_corpus, "documents")
    ]
    assert collect_class_ids(
        find_near_duplicates(spark, sample_corpus)
    ) == brute_force_class_ids(rows)


def test_clusters_documents_with_shared_passage_near_threshold(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(near_dedup, "WAVE_GROWTH", 8)
    passage = generate_prose(0, 100)
    originals = [f"{passage} {generate_prose(seed, 40)}" for seed in range(1, 9)]
    texts = [apply_random_edits(originals[n % 8], n, n % 7) for n in range(80)]
    halves = generate_prose(20, 200, line_words=100).split("\n")
    rows = list(enumerate([*texts, " ".join(halves), " ".join(reversed(halves))]))

    class_ids = collect_class_ids(cluster_near_duplicates(documents(spark, rows)))

    assert class_ids == brute_force_class_ids(rows) and class_ids[81] == 81


def test_keeps_one_row_per_cluster_with_edge_cases_and_duplicates(spark):
    short = generate_prose(0, 30)
    long = generate_prose(1, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, short),
        (10, short.upper()),
        (10, short.upper()),
    ]
    rows += [
        (12, long),
        (11, apply_random_edits(long, 0, 300)),
        (None, "?"),
        (None, "?"),
    ]

    deduplicated = spark_rows(drop_near_duplicates(documents(spark, rows)))

    assert sorted(str(row["doc_id"]) for row in deduplicated) == [
        "0",
        "10",
        "11",
        "2",
        "3",
        "4",
        "5",
        "None",
    ]
    assert_colliding_columns_preserved(deduplicated)


def test_many_near_duplicates_and_partial_overlaps_need_few_comparisons(
    spark, monkeypatch
):
    pair_counts = []
    original_matching = near_dedup._matching

    def matching_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_matching(pairs, *args)

    monkeypatch.setattr(near_dedup, "_matching", matching_spy)
    near_duplicates = [f"{generate_prose(0, 100)} visit{n}" for n in range(500)]
    partial_overlaps = [
        f"{generate_prose(1, 100)} {generate_prose(2 + n, 40)}" for n in range(500)
    ]

    class_ids = collect_class_ids(
        cluster_near_duplicates(
            documents(spark, list(enumerate(near_duplicates + partial_overlaps)))
        )
    )

    assert class_ids == {n: 0 if n < 500 else n for n in range(1_000)}
    assert sum(pair_counts) < 10 * len(class_ids)
