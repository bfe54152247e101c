"""An exact Jaccard self-join that finds sets similar to a set with a lower id.

Based on PPJoin (Xiao, Wang, Lin and Yu, 2008). With tokens sorted by ascending frequency, two
similar sets must share a token in their prefixes (prefix filter), and enough tokens must follow the
first shared one (positional filter). Only pairs that pass these filters are compared.

Each set needs only one earlier match, so candidates are verified in rounds of increasing size,
stopping at the first round with a match. A million near duplicates therefore cost about a million
comparisons.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    min_by,
    pmod,
    row_number,
    xxhash64,
)

from riskstream.llm.staging import StageFn, broadcast_staged_if_small

# Factor by which the number of candidates per set grows each round.
WAVE_GROWTH = 32


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so rounding never puts 4/5 below 0.8."""
    fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < fraction <= 1:
        raise ValueError("a similarity threshold lies above 0 and at most at 1")
    return fraction


def prefix_length(size: Column, threshold: Fraction) -> Column:
    """Return the prefix length needed to find every similar set, under any fixed token order."""
    scaled_slack = size.cast("long") * (threshold.denominator - threshold.numerator)
    return (floor(scaled_slack / threshold.denominator) + 1).cast("int")


def find_near_duplicate_sets(
    sets: DataFrame, threshold: Fraction, store: StageFn
) -> DataFrame:
    """Return the ``id`` of each set whose Jaccard similarity to a lower-id set meets the threshold.

    ``sets`` is a staged table with a unique long ``id`` and an array of distinct long ``tokens``.
    """
    index = store(_build_prefix_index(sets, threshold, store))
    # Entries with the same token, size and reach get the same filter result, so bucket them.
    bucket_keys = ["token", "size", "reach"]
    buckets = store(
        index.groupBy(*bucket_keys).agg(
            F.min("id").alias("first"), count("*").alias("n")
        )
    )
    probes = index.toDF("token", "later", "later_size", "later_reach")
    is_candidate = (col("first") < col("later")) & _passes_filters(threshold)

    earliest_per_token = buckets.groupBy("token").agg(
        F.min("first").alias("first"),
        *(min_by(name, "first").alias(name) for name in bucket_keys[1:]),
    )
    initial_pairs = probes.join(
        broadcast_staged_if_small(store(earliest_per_token)), "token"
    ).filter(is_candidate)
    matched = store(
        _verified(initial_pairs.withColumnRenamed("first", "id"), sets, threshold)
    )

    unmatched = probes.join(broadcast_staged_if_small(matched), "later", "anti")
    pending_probes = store(
        unmatched.join(broadcast_staged_if_small(buckets), "token")
        .filter(is_candidate)
        .select(*bucket_keys, "later", "n")
    )
    rank_start, rank_end = 0, WAVE_GROWTH
    while not pending_probes.isEmpty():
        sample_rank = pmod(xxhash64("id"), col("n"))
        sampled = index.join(broadcast_staged_if_small(buckets), bucket_keys).filter(
            (sample_rank >= rank_start) & (sample_rank < rank_end)
        )
        pairs = pending_probes.join(
            sampled.select(*bucket_keys, "id"), bucket_keys
        ).filter("id < later")
        new_matches = store(_verified(pairs, sets, threshold))
        matched = matched.unionByName(new_matches)
        pending_probes = pending_probes.filter(col("n") > rank_end).join(
            broadcast_staged_if_small(new_matches), "later", "anti"
        )
        rank_start = rank_end
        rank_end = rank_end * WAVE_GROWTH
    return matched.toDF("id")


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, store: StageFn
) -> DataFrame:
    """Build an inverted index of prefix tokens with columns ``token, id, size, reach``.

    ``reach`` is the maximum size of a matching set if this is the first token they share. Tokens
    unique to one set take the first positions in its prefix but need no index entry.
    """
    postings = sets.select(
        "id",
        F.size("tokens").cast("long").alias("size"),
        explode("tokens").alias("token"),
    )
    frequencies = store(postings.groupBy("token").count().filter("count > 1"))
    frequency_desc_window = Window.partitionBy("id").orderBy(
        desc("count"), desc("token")
    )
    numerator, denominator = threshold.as_integer_ratio()
    remaining = col("remaining")
    size = col("size")
    return (
        postings.join(frequencies.hint("shuffle_hash"), "token")
        .withColumn("remaining", row_number().over(frequency_desc_window).cast("long"))
        .filter(size - remaining < prefix_length(size, threshold))
        .select(
            "token",
            "id",
            "size",
            (floor(remaining * (numerator + denominator) / numerator) - size),
        )
        .toDF("token", "id", "size", "reach")
    )


def _passes_filters(threshold: Fraction) -> Column:
    size = col("size")
    later_size = col("later_size")
    length_filter = _meets_threshold(
        least(size, later_size), greatest(size, later_size), threshold
    )
    positional_filter = (size <= col("later_reach")) & (later_size <= col("reach"))
    return length_filter & positional_filter


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``later`` ids of the ``id, later`` pairs that meet the threshold."""
    overlap = F.size(array_intersect("tokens", "later_tokens"))
    # Jaccard >= t is equivalent to overlap / (|A| + |B|) >= t / (1 + t).
    total_size = F.size("tokens") + F.size("later_tokens")
    return (
        pairs.select("id", "later")
        .distinct()
        .join(sets.select("id", "tokens"), "id")
        .join(sets.select("id", "tokens").toDF("later", "later_tokens"), "later")
        .filter(_meets_threshold(overlap, total_size, threshold / (1 + threshold)))
        .select("later")
        .distinct()
    )


def _meets_threshold(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return (
        part.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )
