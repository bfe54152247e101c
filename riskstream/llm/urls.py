"""URL allowlists and blocklists, matched with an equi-join regardless of the number of rules.

Each URL is expanded into the ``<host suffix><path prefix>`` lookup keys that could match a rule.
The join key is the first four bytes of their SHA-256, and the full digest confirms each match.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    least,
    left,
    length,
    lit,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    translate,
)

from riskstream.functions.literals import typed_literal
from riskstream.llm.columns import record, with_lookup
from riskstream.operators.lookups import broadcast_if_small

RULES_SCHEMA = "host string, path string, verdict string"


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(host, path, verdict)`` tuples."""
    rule_records = [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(rule_records, f"array<struct<{RULES_SCHEMA}>>"))
    )


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path that follows the host, up to ``?`` or ``#``."""
    return _url_part(url, 2)


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    A ``host, path, verdict`` rule matches URLs on that host or its subdomains whose path starts
    with the rule's path. The longest rule takes precedence; ties prefer the longer host, then
    ``block``. If no rule matches, ``rule`` is null and ``verdict`` is ``default``.

    A null URL or one without ``://`` has an empty host and path and matches no rule. A rule without
    a path covers its whole host. Rules without a host or a verdict are ignored.
    """
    unique_rules = broadcast_if_small(_deduplicate_rules(rules))
    max_labels, path_lengths = unique_rules.agg(
        F.max("n_labels"), collect_set("path_chars")
    ).first()
    url = col("url")
    parsed_pages = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    # Truncate to the longest rule path, so URLs that differ only beyond it are evaluated once.
    url_key = record(
        host=col("host"), path=left("path", lit(max(path_lengths, default=0)))
    )
    url_keys = parsed_pages.select(url_key.alias("key")).distinct()
    matches = (
        _build_url_lookup_keys(
            url_keys, max_labels or 1, sorted(path_lengths) or [0]
        ).join(unique_rules, "hash_prefix")
        # Digests are the same length, so startswith tests equality. With ==, Spark would add the
        # full digest to the join key.
        .filter(col("digest").startswith(col("rule_digest")))
    )
    precedence = struct(length("rule"), "n_labels", "rule", "verdict")
    best_matches = matches.groupBy("key").agg(F.max(precedence).alias("best"))

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        return {"rule": match.rule, "verdict": coalesce(match.verdict, lit(default))}

    verdicts = broadcast_if_small(
        best_matches.select("key", "best.rule", "best.verdict")
    )
    return with_lookup(parsed_pages, url_key, verdicts, build_verdict_columns)


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one valid rule per host and path with its digest, preferring ``block`` on conflict."""
    valid_rules = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    ).filter(
        "verdict IS NOT NULL AND host != '' AND NOT contains(host, '/')"
        " AND (path = '' OR startswith(path, '/'))"
    )
    strictest_verdict = F.max(struct(col("verdict") == "block", "verdict")).verdict
    rule = concat("host", "path")
    return (
        valid_rules.groupBy("host", "path")
        .agg(strictest_verdict.alias("verdict"))
        .select(
            rule.alias("rule"),
            "verdict",
            size(split("host", r"\.")).alias("n_labels"),
            length("path").alias("path_chars"),
            sha2(rule, 256).alias("rule_digest"),
        )
        .withColumn("hash_prefix", _hash_prefix("rule_digest"))
    )


def _build_url_lookup_keys(
    places: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    """Hash each host suffix and path prefix combination, limited to lengths a rule could match."""
    host, path = col("key.host"), col("key.path")
    labels = split(host, r"\.")
    suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_labels))),
        lambda n: array_join(F.slice(labels, -n, n), "."),
    )
    prefix_lengths = F.filter(lit(path_lengths), lambda n: n <= length(path))
    return (
        places.withColumn("suffix", explode(suffixes))
        .withColumn(
            "prefix", explode(transform(prefix_lengths, lambda n: left(path, n)))
        )
        .select("key", sha2(concat("suffix", "prefix"), 256).alias("digest"))
        .withColumn("hash_prefix", _hash_prefix("digest"))
    )


def _hash_prefix(digest: str) -> Column:
    return conv(left(digest, lit(8)), 16, 10).cast("long")


def _url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
