"""Predefined corpus jobs. Each takes a SparkSession and data directory and returns a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    to_json,
    xxhash64,
)

from riskstream.llm.bpe import decode_tokens, encode_texts
from riskstream.llm.columns import document_text
from riskstream.llm.decontamination import find_contamination
from riskstream.llm.language import identify_languages, train_language_model
from riskstream.llm.line_dedup import dedup_lines
from riskstream.llm.near_dedup import cluster_near_duplicates
from riskstream.llm.quality import evaluate_quality
from riskstream.llm.sharding import assign_shards
from riskstream.llm.staging import checkpoint_result
from riskstream.llm.tables import BENCHMARK, DOCUMENTS, PAGES
from riskstream.llm.urls import filter_urls, create_rules_df
from riskstream.llm.vocabulary import Vocabulary
from riskstream.llm.warc import index_payloads, read_warc, write_warc
from riskstream.sources.files import make_unique_path

VOCABULARY_FILE = "byte_bpe_50k.json"

# Default allow/block rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % 4
    model = train_language_model(docs.filter(fold != 2))
    texts = docs.select("doc_id", fold.eqNullSafe(2).alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, lines that fail a rule, and whether it is kept."""
    return evaluate_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        "removed_lines",
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    verdicts = filter_urls(PAGES.read(spark, data_dir), create_rules_df(spark, rules))
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the removed line numbers."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return cluster_near_duplicates(DOCUMENTS.read(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    overlap = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE)
    return tokenize_and_verify(DOCUMENTS.read(spark, data_dir), vocabulary).drop(
        "token_ids"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and index each record's payload."""
    archive_dir = output_dir or make_unique_path(spark, "archive")
    write_warc(PAGES.read(spark, data_dir), archive_dir)
    return index_payloads(read_warc(spark, archive_dir))


def shard_documents(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing by bytes.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    text = document_text()
    doc_stats = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    return assign_shards(
        checkpoint_result(doc_stats), n_shards, "text_hash", "size", "doc_id"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def tokenize_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row and return ``doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids``.

    ``ids_sha256`` hashes the ids as comma-separated decimals. ``decoded_sha256`` hashes the decoded
    text, so it matches the digest of the original document unless encoding was lossy.
    """
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    token_ids_csv = btrim(to_json("token_ids"), lit("[]"))
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )
