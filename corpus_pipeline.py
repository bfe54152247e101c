"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate and tokenize documents.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last return the documents table schema, with ``n_chars`` kept in sync with the text;
extra columns are dropped. The first stage filters out null, empty and very short texts, and the
third removes duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from riskstream.llm.decontamination import find_contamination
from riskstream.llm.jobs import VOCABULARY_FILE, tokenize_and_verify
from riskstream.llm.line_dedup import dedup_lines
from riskstream.llm.near_dedup import drop_near_duplicates
from riskstream.llm.quality import evaluate_quality
from riskstream.llm.tables import BENCHMARK, DOCUMENTS
from riskstream.llm.vocabulary import Vocabulary
from riskstream.sources.files import Folder, make_unique_path

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null or empty documents."""
    return _replace_text(
        evaluate_quality(docs.select(*_COLUMNS)).filter("kept"), col("clean_text")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents left blank as a result.

    Documents that were already blank pass through unchanged.
    """
    is_emptied = (size("removed_lines") > 0) & ~col("text").rlike(r"\S")
    return _replace_text(
        dedup_lines(docs.select(*_COLUMNS)).filter(~is_emptied), col("text")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster; null and empty texts are duplicates."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Documents with no words are kept."""
    flagged_df = find_contamination(
        docs.select(*_COLUMNS), BENCHMARK.read(spark, sf_dir)
    )
    return flagged_df.filter("NOT contaminated").select(*_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs per row, with digests of the IDs and decoded text; none for null text."""
    return tokenize_and_verify(docs, Vocabulary.load(VOCABULARY_FILE))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output.

    Each stage is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir`` and read
    back by the next. A checkpoint is deleted once the next stage's output is fully written.
    """
    checkpoint_dir = Folder(spark, make_unique_path(spark, "corpus"))
    docs = DOCUMENTS.read(spark, sf_dir)
    previous_stage = ""
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint_dir.write_table_once(name, result)
        checkpoint_dir.discard_own(previous_stage)
        docs = spark.read.schema(result.schema).parquet(checkpoint_dir.path(name))
        previous_stage = name
    return docs


def _replace_text(docs: DataFrame, text: Column) -> DataFrame:
    updated_df = docs.withColumns({"text": text, "n_chars": length(text).cast("long")})
    return updated_df.select(*_COLUMNS)
