"""Detect benchmark passages in training documents by winnowing, using only Spark expressions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) keeps the minimum k-gram hash of every sliding
window. A document and a benchmark item that share a window select the same hash for it, so joining
on these fingerprints finds every shared window while using under a third of the k-grams. Each
match is then expanded to the surrounding windows, which are compared word for word.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from riskstream.llm.columns import (
    document_key,
    document_text,
    let,
    record,
    with_struct_fields,
    with_lookup,
)
from riskstream.llm.words import ascii_lowercase_words, next_elements, shingle_hashes
from riskstream.operators.lookups import broadcast_if_small


def find_contamination(
    docs: DataFrame, items: DataFrame, window_words: int = 10, gram_words: int = 5
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id, text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of ``window_words`` words; a shorter, non-empty item is a single
    window. A document word is a hit if it falls within any occurrence of any window. ``gram_words``
    only affects performance.

    Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal half-open ranges of word indices), the
    sorted ``item_ids`` and ``contaminated``. A null text has no words. Items that share an id are
    listed once, and an item with a null id produces hits but isn't listed.
    """
    item_words = with_struct_fields(
        items, record(words=ascii_lowercase_words(document_text()))
    )
    windows = _build_word_windows(item_words.filter(size("words") > 0), window_words)
    min_length = windows.agg(F.min("length")).first()[0] or window_words
    # Short items are matched by prefix, in a second, finer-grained winnowing pass.
    span = when(col("length") == window_words, window_words).otherwise(min_length)
    words = record(key=document_key(), words=ascii_lowercase_words(document_text()))
    doc_words = with_struct_fields(docs.select("doc_id", "text"), words).select(
        "key", "words"
    )
    candidate_dfs = (
        _find_candidate_passages(
            doc_words, windows.filter(span == n), n, min(gram_words, n), window_words
        )
        for n in {window_words, min_length}
    )
    passages = windows.select(
        array_join("window", " ").alias("passage"), "item_id"
    ).distinct()
    hits_by_doc = (
        reduce(DataFrame.unionByName, candidate_dfs)
        .join(broadcast_if_small(passages), "passage")
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("hits"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    coverage = with_struct_fields(hits_by_doc, _summarize_coverage(col("hits"))).drop(
        "hits"
    )

    def build_output_columns(row: Column) -> dict[str, Column]:
        return {
            "n_words": size(ascii_lowercase_words(document_text())).cast("long"),
            "n_hit": coalesce(row.n_hit, lit(0)).cast("long"),
            "hit_spans": coalesce(row.hit_spans, array()),
            "item_ids": coalesce(row.item_ids, array()),
            "contaminated": row.isNotNull(),
        }

    return with_lookup(
        docs, document_key(), broadcast_if_small(coverage), build_output_columns
    )


def winnow(hashes: Column, width: int) -> Column:
    """Select the minimum of each sliding window of ``width`` hashes.

    Returns one ``fingerprint`` per run of windows that share a minimum, with the index of the
    ``first`` window in the run. A run has at most ``width`` windows.
    """

    def window_min(first: Column, index: Column) -> Column:
        return (
            least(first, *next_elements(hashes, index, width - 1))
            if width > 1
            else first
        )

    def deduplicate(minima: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            prev = get(minima, index - 1)
            return (
                (index == 0)
                | (minima[index] != prev)
                | (get(hashes, index - 1) == prev)
            )

        starts = F.filter(sequence(lit(0), size(hashes) - width), is_run_start)
        return transform(
            starts, lambda start: record(fingerprint=minima[start], first=start)
        )

    return when(size(hashes) >= width, let(transform(hashes, window_min), deduplicate))


def _build_word_windows(item_words: DataFrame, window_words: int) -> DataFrame:
    length = least(size("words"), lit(window_words))
    starts = sequence(lit(1), size("words") - length + 1)
    return item_words.withColumn("start", explode(starts)).select(
        "item_id",
        length.alias("length"),
        F.slice("words", "start", length).alias("window"),
    )


def _find_candidate_passages(
    doc_words: DataFrame,
    windows: DataFrame,
    span: int,
    gram_words: int,
    max_length: int,
) -> DataFrame:
    """Return each document ``passage`` whose first ``span`` words may match a window's prefix."""
    width = span - gram_words + 1
    min_hash = array_min(shingle_hashes(F.slice("window", 1, span), gram_words))
    # Deduplicate to avoid join fan-out when many items share a phrase.
    item_fingerprints = windows.select(
        min_hash.alias("fingerprint"), "length"
    ).distinct()
    winnowed = let(
        shingle_hashes(col("words"), gram_words), lambda hashes: winnow(hashes, width)
    )
    context = F.slice("words", col("first") + 1, width - 1 + max_length)
    shift, length = col("shift"), col("length")
    return (
        with_struct_fields(doc_words, record(picks=winnowed))
        .select("key", "words", inline("picks"))
        .select("key", "fingerprint", "first", context.alias("context"))
        .join(broadcast_if_small(item_fingerprints), "fingerprint")
        .withColumn("shift", explode(lit(list(range(width)))))
        .filter(shift + length <= size("context"))
        .select(
            "key",
            (col("first") + shift).alias("start"),
            "length",
            array_join(F.slice("context", shift + 1, length), " ").alias("passage"),
        )
    )


def _summarize_coverage(hits: Column) -> Column:
    def summarize(covered: Column) -> Column:
        def bounds(step: int) -> Column:
            return F.filter(
                covered, lambda x, i: ~get(covered, i + step).eqNullSafe(x + step)
            )

        spans = zip_with(
            bounds(-1), bounds(1), lambda low, high: record(start=low, end=high + 1)
        )
        return record(n_hit=size(covered), hit_spans=spans)

    positions = transform(
        hits, lambda hit: sequence(hit.start, hit.start + hit.length - 1)
    )
    return let(sort_array(array_distinct(flatten(positions))), summarize)
