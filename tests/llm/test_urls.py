"""Tests for URL filtering. All URLs here are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanloom.llm.bloom import build_cascade, filter_listed_keys
from loanloom.llm.jobs import URL_RULES, url_verdicts
from loanloom.llm.urls import SUSPICIOUS_WORDS, classify_urls, find_suspicious_domains
from loanloom.session import create_local_dataframe
from tests.llm.corpora import row_multiset, with_conflicting_columns

RULE_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/no-scheme",
    "http://",
    "://net/",
    "http://example.net",
    "http://example.net?q=/en/",
    "HTTP://WWW.Example.NET/en/a#x?y",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:8080/en/",
    "http://user@example.com/de/",
    "http://internet/",
    "http://a.org/fr/\nline",
    "http://ÄB.org/fr/é",
    "http://a.com/go?to=http://b.net/",
    "x?y://example.com/de/z",
    "http://free-bets.example.org/fr/",
    "http://m.free-bets.example.org/en/",
    "http://alphabets.example.org/en/",
    "http://" + "a." * 20_000 + "example.com/de/" + "b" * 50_000,
]


def reference_url_verdict(url, rules=URL_RULES):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    default_verdict = (
        "block" if set(re.split("[-_.0-9]", host)) & set(SUSPICIOUS_WORDS) else "allow"
    )
    _, verdict, rule = max(matching_rules, default=(0, default_verdict, None))
    return host, path, rule, verdict


def test_job_matches_reference_verdicts(spark, sample_corpus):
    pages = pq.read_table(sample_corpus / "pages.parquet").to_pylist()
    expected = Counter(
        (page["page_id"], *reference_url_verdict(page["url"])) for page in pages
    )
    assert (
        row_multiset(
            url_verdicts(spark, str(sample_corpus)),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


@pytest.mark.parametrize("keys_per_cascade", [1000, 4])
def test_handles_edge_case_urls_ties_duplicates_and_conflicting_columns(
    spark, keys_per_cascade
):
    valid_rules = [*URL_RULES, *URL_RULES, ("a.org", "/f", "block")]
    rules_df = create_local_dataframe(
        spark,
        [*valid_rules, (None, "/", "block"), ("com", "/", None), ("co", "m/", "block")],
        RULE_SCHEMA,
    )
    pages_df = with_conflicting_columns(
        create_local_dataframe(
            spark, [(url,) for url in EDGE_CASE_URLS * 2], "url string"
        ).coalesce(2)
    )
    classified_df = classify_urls(
        pages_df, rules_df, find_suspicious_domains(pages_df), keys_per_cascade
    )
    expected = Counter(
        (url, *reference_url_verdict(url, valid_rules), "hits")
        for url in EDGE_CASE_URLS * 2
    )
    assert (
        row_multiset(classified_df, "url", "host", "path", "rule", "verdict", "hits")
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = create_local_dataframe(spark, [("http://a.net/",)], "url string")
    rules_df = create_local_dataframe(spark, URL_RULES, RULE_SCHEMA)
    assert row_multiset(
        classify_urls(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == {(None, "allow"): 1}
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []


def test_bloom_cascade_is_exact_on_universe_and_sized_by_listed_keys(spark):
    universe_df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "id", "concat('key', id) AS key"
    )
    cascade = build_cascade(
        universe_df.filter("id % 20 = 0").select("key"), universe_df.select("key")
    )
    assert len(cascade) >= 4
    assert sum(words.nbytes for _, _, words in cascade) < 3 * 10_000
    is_listed = (
        F.size(
            filter_listed_keys(F.array("key"), spark.sparkContext.broadcast(cascade))
        )
        == 1
    )
    assert universe_df.filter(is_listed != F.expr("id % 20 = 0")).count() == 0
