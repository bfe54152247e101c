"""Remove exact and near-duplicate lines using only DataFrame operations.

Exact duplicates are resolved by aggregation, so even a line that appears on a third of all pages
enters the similarity join only once. Lines that cannot match any other are pruned before the join.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    floor,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskstream.llm.columns import (
    document_key,
    document_text,
    let,
    record,
    with_struct_fields,
    with_lookup,
)
from riskstream.llm.set_join import (
    threshold_to_fraction,
    find_near_duplicate_sets,
    prefix_length,
)
from riskstream.llm.staging import StageFn, broadcast_staged_if_small, staging
from riskstream.llm.words import (
    next_elements,
    padded_shingle_hashes,
    split_on_whitespace,
)
from riskstream.operators.lookups import broadcast_if_small

# Composite key for a line's content, made of two 64-bit hashes.
_IDENTITY = ["digest", "second_digest"]
# A line's hash-ordered prefix is extended by two tokens, plus one per this many tokens.
_TOKENS_PER_EXTRA = 32
_HOT_TOKEN_SAMPLE = 0.01


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of earlier lines in the corpus.

    Lines are split on ``\\n``. A line's tokens are its distinct shingles of ``shingle_words``
    words, compared by 64-bit hash; a shorter line is one token, and a size of 1 gives word sets.
    A line is removed if its Jaccard similarity to any earlier line, removed or not, is at least
    ``threshold``. Lines are ordered by ``doc_id`` (nulls first), then by a hash of the document's
    text, then by line number.

    Returns every row, with zero-based line numbers in ``removed_lines``. Blank lines are always
    kept, and a null text stays null. Rows with the same id and text count as one document, so they
    are not deduplicated against each other.
    """
    min_jaccard = threshold_to_fraction(threshold)
    texts = docs.select(document_key().alias("key"), document_text().alias("text"))
    with staging(docs.sparkSession, "line-dedup") as store:
        line_index = store(_explode_lines(texts).drop("line"))
        dup_keys = broadcast_staged_if_small(
            store(line_index.groupBy(_IDENTITY).count().filter("count > 1"))
        )
        dups = store(line_index.join(dup_keys, _IDENTITY, "semi"))
        first_seen = broadcast_if_small(
            dups.groupBy(_IDENTITY).agg(F.min("place").alias("first"))
        )
        exact_dups = dups.join(first_seen, _IDENTITY).filter("place != first")

        def drop_exact_dups(lines: DataFrame) -> DataFrame:
            joined = lines.join(first_seen, _IDENTITY, "left")
            return joined.filter("first IS NULL OR place = first").drop("first")

        def build_postings(df: DataFrame) -> DataFrame:
            return _prefix_postings(
                drop_exact_dups(_explode_lines(df)), min_jaccard, shingle_words
            )

        hot_tokens = store(
            _find_hot_tokens(
                build_postings(texts.sample(_HOT_TOKEN_SAMPLE, seed=0)), store
            )
        )
        candidates = broadcast_staged_if_small(
            store(_find_candidate_lines(build_postings(texts), hot_tokens))
        )
        candidate_lines = drop_exact_dups(line_index.join(candidates, "digest", "semi"))
        line_ids = store(
            _assign_ordered_ids(candidate_lines.select("place").distinct())
        )
        sets = store(_build_token_sets(texts, line_ids, shingle_words))
        near_dups = line_ids.join(
            find_near_duplicate_sets(sets, min_jaccard, store), "id"
        ).select("place")

        removals = broadcast_if_small(
            exact_dups.select("place")
            .unionByName(near_dups)
            .groupBy("place.key")
            .agg(sort_array(collect_set("place.line_no")).alias("numbers"))
        )
    return with_lookup(docs, document_key(), removals, _line_removal_columns)


def _explode_lines(texts: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position (``place``) and content hashes."""
    return (
        texts.select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(ltrim("line", lit(" \t\v\f\r")) != "")
        .select(
            struct("key", "line_no").alias("place"),
            xxhash64("line").alias("digest"),
            xxhash64(lit(1), "line").alias("second_digest"),
            "line",
        )
    )


def _prefix_postings(
    lines: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Build an inverted index from prefix ``token`` to line ``digest``, without token frequencies.

    Prefix filtering is valid for any token order; here tokens are ordered by the hash of their
    first word. If both prefixes are extended by k tokens, they must share k more. A line can
    therefore match only if ``n_needed`` of its prefix tokens also appear in other prefixes. This
    prunes most lines at a fraction of the cost of counting all their tokens.
    """

    def extension(size: Column) -> Column:
        return 2 + floor(size / _TOKENS_PER_EXTRA).cast("int")

    hashes = transform(split_on_whitespace(col("line")), lambda word: xxhash64(word))
    # A line has at most as many tokens as shingles, and at least as many as distinct first words.
    max_tokens = greatest(F.size("hashes") - (shingle_words - 1), lit(1))
    min_tokens = F.size("firsts")
    prefix_size = least(
        prefix_length(max_tokens, threshold) + extension(max_tokens), min_tokens
    )
    min_overlap = min_tokens - prefix_length(min_tokens, threshold) + 1
    token = xxhash64(
        "first", *next_elements(col("hashes"), col("start"), shingle_words - 1)
    )
    return (
        with_struct_fields(lines, record(hashes=hashes))
        .withColumn(
            "firsts", sort_array(array_distinct(F.slice("hashes", 1, max_tokens)))
        )
        .withColumn("last_first", element_at("firsts", prefix_size))
        .withColumn("n_needed", least(min_overlap, 1 + extension(min_overlap)))
        .select("*", posexplode("hashes").alias("start", "first"))
        .filter((col("first") <= col("last_first")) & (col("start") < max_tokens))
        .select(token.alias("token"), "digest", "n_needed")
    )


def _find_hot_tokens(sampled_postings: DataFrame, store: StageFn) -> DataFrame:
    """Estimate which tokens would each fill a shuffle partition. This only affects performance."""
    counts = store(sampled_postings.groupBy("token").count())
    n_partitions = int(
        sampled_postings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = counts.select(F.sum("count") / n_partitions).scalar()
    return counts.filter(col("count") > greatest(rows_per_partition, lit(1))).select(
        "token"
    )


def _find_candidate_lines(postings: DataFrame, hot_tokens: DataFrame) -> DataFrame:
    """Return the ``digest`` of each line that shares enough prefix tokens with other lines.

    Hot tokens are assumed to be shared, which can only add candidates. The remaining tokens have
    little enough skew for one shuffle to serve both the aggregation and the join back; Spark reuses
    the exchange because both read all its columns.
    """
    by_token = postings.join(
        broadcast_staged_if_small(hot_tokens), "token", "anti"
    ).repartition("token")
    line_hash = xxhash64("digest", "n_needed")
    flags = by_token.groupBy("token").agg(
        (F.min(line_hash) != F.max(line_hash)).alias("is_shared")
    )
    shared = by_token.join(
        flags.filter("is_shared").select("token").hint("shuffle_hash"), "token"
    )
    if not hot_tokens.isEmpty():
        shared = shared.unionByName(
            postings.join(broadcast_staged_if_small(hot_tokens), "token", "semi")
        )
    has_min_overlap = (count("*") >= F.min("n_needed")).alias("has_enough")
    return (
        shared.groupBy("digest")
        .agg(has_min_overlap)
        .filter("has_enough")
        .select("digest")
    )


def _assign_ordered_ids(places: DataFrame) -> DataFrame:
    """Assign a monotonically increasing long ``id`` to each row, in ``place`` order."""
    return places.orderBy("place").select(
        "place", monotonically_increasing_id().alias("id")
    )


def _build_token_sets(
    texts: DataFrame, line_ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Re-read the given lines from their documents and return each ``id`` with all ``tokens``."""
    line_refs_by_doc = line_ids.groupBy("place.key").agg(
        collect_list(struct("id", "place.line_no")).alias("wanted")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "wanted", lambda ref: record(id=ref.id, line=lines[ref.line_no])
        )

    matched_docs = texts.join(broadcast_if_small(line_refs_by_doc), "key")
    lines = matched_docs.select(
        inline(let(split("text", "\n"), select_lines))
    ).distinct()
    shingles = padded_shingle_hashes(split_on_whitespace(col("line")), shingle_words)
    return lines.select("id", array_distinct(shingles).alias("tokens"))


def _line_removal_columns(removal: Column) -> dict[str, Column]:
    def drop_lines(lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removal.numbers
        )
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    return {
        "text": when(removal.isNull(), col("text")).otherwise(
            let(split("text", "\n"), drop_lines)
        ),
        "removed_lines": coalesce(removal.numbers, array()),
    }
