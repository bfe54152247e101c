"""Test shard assignment against the optimal contiguous partitioning from dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from riskstream.llm.jobs import shard_documents
from riskstream.llm.sharding import assign_shards, write_shards
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_stored_rows,
    with_colliding_columns,
)
from tests.support import spark_rows

SCHEMA = "n bigint, family string, weight bigint"


def min_shard_capacity(sizes: list[int], n_shards: int) -> int:
    prefix_sums = np.concatenate([[0], np.cumsum(sizes)])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best, total - prefix_sums)[: n + 1].min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def assert_contiguous_slots(rows: list[dict]) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    ("n_rows", "n_shards", "hot_share"),
    [(3_000, 16, 0), (3_000, 7, 1 / 3), (5, 16, 0), (40, 1, 0)],
)
def test_minimizes_max_shard_size(spark, many_partitions, n_rows, n_shards, hot_share):
    rng = random.Random(n_shards)
    keys = [
        None if rng.random() < hot_share else str(rng.randrange(n_rows))
        for _ in range(n_rows)
    ]
    rows = [(n, key, int(rng.paretovariate(1.5) * 9) - 9) for n, key in enumerate(keys)]
    rows += [rows[0], (None, "weightless", None)]
    df = with_colliding_columns(create_small_dataframe(spark, rows, SCHEMA)).withColumn(
        "slot", lit("old")
    )

    assigned = assign_shards(df, n_shards, "family", "weight", "n")

    result = spark_rows(
        assigned.withColumn("place", xxhash64("family")), "shard", "slot"
    )
    key_hashes = [row["place"] for row in result]
    assert len(result) == len(rows) and key_hashes == sorted(key_hashes)
    assert len({(row["place"], row["shard"]) for row in result}) == len(set(key_hashes))
    group_sizes, shard_sizes = (
        [
            sum(row["weight"] or 0 for row in group)
            for _, group in groupby(result, lambda row: row[column])
        ]
        for column in ("place", "shard")
    )
    assert (
        max(shard_sizes) == min_shard_capacity(group_sizes, n_shards)
        and result[-1]["shard"] < n_shards
    )
    assert len(shard_sizes) == n_shards or n_rows < n_shards
    assert_contiguous_slots(result)
    assert_colliding_columns_preserved(result)


def test_job_computes_size_and_checksum_for_every_document(spark, corpus_dir):
    texts = [
        (row["text"] or "").encode()
        for row in read_stored_rows(corpus_dir, "documents")
    ]

    rows = spark_rows(shard_documents(spark, corpus_dir))

    actual = Counter((row["size"], row["text_crc32"]) for row in rows)
    assert actual == Counter((len(text) + 1, zlib.crc32(text)) for text in texts)
    assert len({(row["text_crc32"], row["shard"]) for row in rows}) == len(set(texts))
    assert_contiguous_slots(rows)


def test_write_shards_round_trip(spark, tmp_path):
    df = create_small_dataframe(spark, [(n, str(n), 1) for n in range(30)], SCHEMA)

    write_shards(assign_shards(df, 3, "family", "weight", "n"), f"{tmp_path}/shards")

    shard_counts = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count()
    assert dict(shard_counts.collect()) == {0: 10, 1: 10, 2: 10}
