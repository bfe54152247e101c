"""Near-duplicate clustering with Order MinHash candidates and banded alignment verification.

Exact duplicates are collapsed into one node up front. Texts that share a sketch go into the same
bucket. The clusters are the same as those from an all-pairs comparison within each bucket, but few
of those pairs are generated. Each text is first compared with its bucket's centre, which resolves
nearly all of them. In buckets that still span several clusters, an exact prefix filter prunes the
candidates, and the rest are compared in rounds of increasing size until the clusters have merged
or no candidates remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from riskstream.llm.alignment import within_edit_distance
from riskstream.llm.arrays import to_list_array, get_value_lengths, iter_chunk_slices
from riskstream.llm.columns import (
    document_key,
    document_text,
    let,
    temp_column_name,
    record,
    with_struct_fields,
    with_lookup,
)
from riskstream.llm.components import connected_components, relabel
from riskstream.llm.order_minhash import compute_sketches
from riskstream.llm.set_join import WAVE_GROWTH, threshold_to_fraction
from riskstream.llm.staging import (
    StageFn,
    broadcast_staged_if_small,
    checkpoint_result,
    staging,
)
from riskstream.llm.words import lowercase_words, shingle_hashes
from riskstream.operators.lookups import broadcast_if_small

_PORTION_SHINGLES = 2**17


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Each text is represented as a sequence of ``shingle_words``-word shingles, ignoring case and
    punctuation. A shorter text becomes a single shingle, and a text with no words matches only its
    exact duplicates. Two texts match if ``1 - edit_distance / max_length >= similarity``.

    Texts are compared if they share any of ``n_sketches`` sketches of ``n_minima`` shingles each.
    With the defaults, the false negative rate is one in twenty million at a Jaccard similarity of
    0.8, and one in a thousand at two thirds, the lowest for a matching pair.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_sketches: int = 32
    n_minima: int = 4


def cluster_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    A cluster is a connected component of matching texts. Its ``class_id`` is its minimum
    ``doc_id``, which is null only if all its ids are null. Exactly one row with that id is kept per
    cluster, even if the input has duplicate rows. Null and empty texts form a single cluster.
    """
    copy_number = explode(sequence(lit(1), "n_rows")).alias("copy")
    return (
        _build_clusters(docs, rule)
        .select("key.doc_id", "class_id", "class_size", "is_first", copy_number)
        .withColumn("kept", col("is_first") & (col("copy") == 1))
        .drop("is_first", "copy")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the row :func:`cluster_near_duplicates` keeps for each cluster, with all columns."""
    clusters = _build_clusters(docs, rule)
    duplicate_keys = broadcast_if_small(
        clusters.filter("NOT is_first OR n_rows > 1").select("key", "is_first")
    )
    keep_col = temp_column_name()
    key_col = temp_column_name()
    flagged = with_lookup(
        docs, document_key(), duplicate_keys, lambda match: {keep_col: match.is_first}
    )
    deduplicated = flagged.filter(isnull(keep_col))
    if not duplicate_keys.filter("is_first").isEmpty():
        duplicate_rows = flagged.filter(col(keep_col)).withColumn(
            key_col, document_key()
        )
        deduplicated = deduplicated.union(
            duplicate_rows.dropDuplicates([key_col]).drop(key_col)
        )
    return deduplicated.drop(keep_col)


def _build_clusters(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return ``key, n_rows, class_id, class_size, is_first`` for each distinct document."""
    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    with staging(docs.sparkSession, "near-dedup") as store:
        doc_sketches = store(_compute_sketches(texts, rule))
        nodes = store(
            doc_sketches.groupBy("digest")
            .agg(F.min("key").alias("key"), first("sketches").alias("sketches"))
            .withColumn("node", monotonically_increasing_id())
        )
        labels = _cluster_candidates(texts, nodes, rule, store)
        # Stage this so the join below can split partitions skewed by heavily duplicated texts.
        digests = store(relabel(nodes.select("digest", "node"), labels, "node"))
        documents = store(
            doc_sketches.join(digests, "digest")
            .groupBy("node", "key")
            .agg(count("*").alias("n_rows"))
        )
        canonical_key = F.min(
            record(is_nameless=isnull("key.doc_id"), key=col("key"))
        ).key
        cluster_stats = store(
            documents.groupBy("node").agg(
                canonical_key.alias("first"), F.sum("n_rows").alias("class_size")
            )
        )
        return checkpoint_result(
            documents.join(cluster_stats, "node").selectExpr(
                "key",
                "n_rows",
                "first.doc_id AS class_id",
                "class_size",
                "key = first AS is_first",
            )
        )


def _shingles(rule: NearDuplicateConfig) -> Column:
    def fall_back_to_text(words: Column) -> Column:
        return when(size(words) > 0, words).otherwise(array("text"))

    return shingle_hashes(
        let(lowercase_words(col("text")), fall_back_to_text), rule.shingle_words
    )


def _compute_sketches(texts: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``key``, 128-bit shingle sequence ``digest`` and ``sketches``."""

    @arrow_udf("array<long>")
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, _PORTION_SHINGLES):
                shingles = batch[chunk].flatten().to_numpy()
                lengths = get_value_lengths(batch[chunk])
                sketches = compute_sketches(
                    shingles, lengths, rule.n_sketches, rule.n_minima
                )
                yield to_list_array(
                    np.arange(len(lengths) + 1) * rule.n_sketches, sketches.ravel()
                )

    digest = record(high=xxhash64("shingles"), low=xxhash64(lit(1), "shingles"))
    return with_struct_fields(texts, record(shingles=_shingles(rule))).select(
        "key", digest.alias("digest"), sketch_udf("shingles").alias("sketches")
    )


def _cluster_candidates(
    texts: DataFrame, nodes: DataFrame, rule: NearDuplicateConfig, store: StageFn
) -> DataFrame:
    """Return a staged table with the cluster ``label`` of each ``node`` that shares a bucket."""
    members = store(_bucket_members(nodes, store))
    labels = store(members.select("node", col("node").alias("label")).distinct())
    candidate_nodes = nodes.join(broadcast_staged_if_small(labels), "node", "semi")
    sequences = store(
        texts.join(broadcast_if_small(candidate_nodes.select("key", "node")), "key")
        .dropDuplicates(["node"])
        .join(candidate_nodes.select("node", "sketches"), "node")
        .select("node", "sketches", _shingles(rule).alias("shingles"))
    )

    def merge_clusters(pairs: DataFrame) -> DataFrame:
        edges = store(relabel(_matching(pairs, sequences, rule), labels, "a", "b"))
        if edges.isEmpty():
            return labels
        return store(relabel(labels, connected_components(edges, store), "label"))

    labels = merge_clusters(members.filter("node != centre").select("node", "centre"))
    unresolved = _filter_mixed_bucket_members(
        members.filter("node != centre"), labels, store
    )
    if unresolved.isEmpty():
        return labels
    unresolved_texts = sequences.join(
        broadcast_staged_if_small(store(unresolved.select("node").distinct())), "node"
    )
    entries = store(
        _prefix_entries(
            unresolved_texts.join(broadcast_staged_if_small(labels), "node"),
            rule,
            store,
        )
    )
    pivot_limit = WAVE_GROWTH
    while not (
        entries := _filter_mixed_bucket_members(entries, labels, store)
    ).isEmpty():
        labels = merge_clusters(
            _pairs_with_pivots(entries, entries.filter(col("lot") < pivot_limit))
        )
        entries = entries.filter(col("lot") >= pivot_limit).drop("label")
        pivot_limit = pivot_limit * WAVE_GROWTH
    return labels


def _bucket_members(nodes: DataFrame, store: StageFn) -> DataFrame:
    """Return ``bucket, node, centre`` for each member of a bucket with more than one node.

    The centre is the text with the most sketch collisions. It is likely the original, so it can
    link copies that differ too much to match each other.
    """
    node_buckets = nodes.select("node", explode("sketches").alias("bucket"))
    buckets = store(node_buckets.groupBy("bucket").count().filter("count > 1"))
    members = store(node_buckets.join(broadcast_staged_if_small(buckets), "bucket"))
    collision_counts = store(
        members.groupBy("node").agg(F.sum(col("count") - 1).alias("company"))
    )
    centres = store(
        members.join(broadcast_staged_if_small(collision_counts), "node")
        .groupBy("bucket")
        .agg(max_by("node", "company").alias("centre"))
    )
    return members.join(broadcast_staged_if_small(centres), "bucket").drop("count")


def _prefix_entries(
    texts: DataFrame, rule: NearDuplicateConfig, store: StageFn
) -> DataFrame:
    """Build a shingle prefix index in which matching texts from different clusters share a bucket.

    With shingles sorted by ascending frequency, the first shared shingle must be followed by enough
    others in both texts for them to align. Each text is therefore indexed only by its rarest
    shingles, with ``reach`` as the maximum ``length`` it can match from that position. Shingles
    unique to one cluster sort first and need no bucket, which prunes the many texts that only quote
    the same passage.
    """
    threshold = threshold_to_fraction(rule.similarity)
    postings = texts.select(
        "node",
        "label",
        size("shingles").alias("length"),
        explode("shingles").alias("bucket"),
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("bucket")
    )
    remaining = count("*").over(frequency_desc_window)
    # The rank picks the round in which a text is a pivot, using the same hash in every bucket.
    sample_rank = pmod(xxhash64("node"), 2**30) / 2**30 * col("count")
    return (
        postings.join(
            broadcast_staged_if_small(store(_find_mixed_buckets(postings))), "bucket"
        )
        .withColumn(
            "reach", floor(remaining * threshold.denominator / threshold.numerator)
        )
        .filter("reach >= length")
        .select("bucket", "node", "length", "reach", sample_rank.alias("lot"))
        .distinct()
    )


def _pairs_with_pivots(entries: DataFrame, pivots: DataFrame) -> DataFrame:
    return (
        entries.alias("one")
        .join(pivots.alias("other"), "bucket")
        .filter("one.label != other.label")
        .filter("one.length <= other.reach AND other.length <= one.reach")
        .select("one.node", "other.node")
    )


def _matching(
    pairs: DataFrame, sequences: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Return the node pairs ``a, b`` that share a sketch and are within the edit distance limit."""
    max_edit_ratio = 1 - threshold_to_fraction(rule.similarity)

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = []
            for left, right in zip(batch["a_shingles"], batch["b_shingles"]):
                left_shingles = left.values.to_numpy()
                right_shingles = right.values.to_numpy()
                max_edits = int(
                    max_edit_ratio * max(len(left_shingles), len(right_shingles))
                )
                match_mask.append(
                    within_edit_distance(left_shingles, right_shingles, max_edits)
                )
            yield batch.select(["a", "b"]).filter(pa.array(match_mask, pa.bool_()))

    return (
        pairs.toDF("a", "b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
        .join(sequences.toDF("a", "a_sketches", "a_shingles"), "a")
        .join(sequences.toDF("b", "b_sketches", "b_shingles"), "b")
        .filter(arrays_overlap("a_sketches", "b_sketches"))
        .select("a", "b", "a_shingles", "b_shingles")
        .mapInArrow(verify_pairs, "a long, b long")
    )


def _filter_mixed_bucket_members(
    members: DataFrame, labels: DataFrame, store: StageFn
) -> DataFrame:
    """Stage and return the members of buckets that span multiple clusters, with their ``label``."""
    labelled = members.join(broadcast_staged_if_small(labels), "node")
    return store(
        labelled.join(
            broadcast_staged_if_small(store(_find_mixed_buckets(labelled))),
            "bucket",
            "semi",
        )
    )


def _find_mixed_buckets(labelled: DataFrame) -> DataFrame:
    """Return each ``bucket`` that has more than one distinct ``label``, with its row ``count``."""
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    bucket_stats = labelled.groupBy("bucket").agg(is_mixed, count("*").alias("count"))
    return bucket_stats.filter("is_mixed").drop("is_mixed")
