"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import left, lit

from riskstream.llm import urls
from riskstream.sources.tables import create_small_dataframe
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import spark_rows


def run_url_filter(spark, input_urls, rules, **options) -> list[dict]:
    pages_df = with_colliding_columns(
        create_small_dataframe(spark, [(url,) for url in input_urls], "url string")
    )
    rules_df = create_small_dataframe(spark, rules, urls.RULES_SCHEMA)
    return spark_rows(
        urls.filter_urls(pages_df.withColumn("host", lit(1)), rules_df, **options)
    )


@pytest.mark.parametrize("prefixes_collide", [False, True])
def test_longest_matching_rule_takes_precedence(
    spark, no_broadcasts, monkeypatch, prefixes_collide
):
    if prefixes_collide:
        monkeypatch.setattr(urls, "_hash_prefix", lambda digest: left(digest, lit(1)))
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randrange(6)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    input_urls = [
        "https://{}{}?q=/x".format(*generate_host_and_path()) for _ in range(600)
    ]

    result = run_url_filter(spark, input_urls, rules, default="review")

    assert sorted(row["url"] for row in result) == sorted(input_urls)
    for row in result:
        matches = [
            (len(host + path), len(host), verdict, host + path)
            for host, path, verdict in rules
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matches, default=(0, 0, "review", None)
        )[2:]


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "x" * 100_000
    expected = {
        None: ("", "", None),
        "example.org/es/": ("", "", None),
        "HTTP://É.Example.ORG/ES/#x": ("É.example.org", "/ES/", "org/"),
        "http://example.org": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
        "http://example.net?u=http://example.org/es/": ("example.net", "", "net"),
        f"http://example.org{long_path}": ("example.org", long_path, "example.org/es/"),
    }
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("net", None, "block"),
    ]
    rules += [
        (None, "/", "block"),
        ("", "", "block"),
        ("o", "rg", "block"),
        ("org", "/E", None),
    ]

    result = run_url_filter(spark, list(expected), rules)

    assert {
        row["url"]: (row["host"], row["path"], row["rule"]) for row in result
    } == expected
    assert_colliding_columns_preserved(result)


def test_empty_rules_return_default_verdict(spark):
    (row,) = run_url_filter(spark, ["http://example.org/"], [])
    assert (row["rule"], row["verdict"]) == (None, "allow")
