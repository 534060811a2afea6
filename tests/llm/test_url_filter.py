"""Test the URL filter against brute-force rule matching. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, format_string

from concordex.llm.bloom import BlockedBloomFilter
from concordex.llm.tables import read_table
from concordex.llm.url_filter import canonical_url, apply_url_rules, rule_table
from tests.llm.corpus import read_columns
from tests.support.frames import assert_same_rows, create_df, get_query_plan

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("allow", "net", "/es/"),
    ("block", "org", "/abc"),
    ("allow", "ab.org", "/"),
]
EDGE_CASE_URLS = [
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/A",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://awww.example.com/en/#x",
    "http://example.com:80/en/",
    "http://İ.example.net/es/\n?a",
    "x://com/",
    "://.com/en/",
    "a?b=http://example.com/en/ ftp://example.net/es/",
    "http://ab.org/abcd",
    "http://b.org/abcd",
    "http:///es/",
    f"http://{'a.' * 300}net/es/{'x' * 100_000}",
]


def plain_verdict(url):
    parts = re.match(r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2])
    host = parts[1].encode().lower().decode()
    path = parts[2]
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


def test_verdicts_match_brute_force_reference(spark, corpus_dir):
    result = apply_url_rules(
        read_table(spark, corpus_dir, "pages").select("url"), rule_table(spark, RULES)
    )
    assert_same_rows(
        result,
        [plain_verdict(url) for (url,) in read_columns(corpus_dir, "pages", "url")],
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", get_query_plan(result))


def test_handles_edge_case_urls_and_conflicting_columns(spark, no_broadcasts):
    pages = create_df(
        spark,
        "url string, host int, entry int, hit int",
        [(url, 1, 2, 3) for url in EDGE_CASE_URLS],
    )
    result = (
        apply_url_rules(pages, rule_table(spark, RULES))
        .filter("entry = 2 and hit = 3")
        .drop("entry", "hit")
    )
    assert_same_rows(result, map(plain_verdict, EDGE_CASE_URLS))


def test_normalizes_urls_to_canonical_form(spark):
    expected = [
        ("https://me@WWW.A.test.:443/p/?b=2&utm_source=x&a=1#top", "a.test/p?a=1&b=2"),
        ("http://a.test/?ref=x", "a.test"),
        ("http://a.test:8080/P?reference=1", "a.test:8080/P?reference=1"),
        ("a.test/p", None),
        (None, None),
    ]
    urls = create_df(spark, "url string", [(url,) for url, _ in expected])
    assert_same_rows(urls.select("url", canonical_url(col("url"))), expected)


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_join_removes_bloom_false_positives_and_rules_override_blocklist(
    spark, no_broadcasts, max_blocks
):
    pages = spark.range(3000).select(
        "id", format_string("https://www.hot.test/%d/#top", "id").alias("url")
    )
    blocklist = spark.range(0, 3000, 3).select(
        format_string("http://hot.test/%d", "id").alias("url")
    )
    result = apply_url_rules(
        pages, rule_table(spark, [("allow", "HOT.test", "/3/")]), blocklist, max_blocks
    )
    assert {row.id for row in result.filter("verdict = 'block'").collect()} == set(
        range(0, 3000, 3)
    ) - {3}


def test_empty_rule_table_allows_all_urls(spark):
    result = apply_url_rules(
        create_df(spark, "url string", [("http://a.test/",)]), rule_table(spark, [])
    )
    assert_same_rows(result, [("http://a.test/", "a.test", "/", None, "allow")])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), col("id"), 20_000)
    assert bloom.passing(spark.range(20_000), col("id")).count() == 20_000
    assert bloom.passing(spark.range(20_000, 220_000), col("id")).count() < 400
