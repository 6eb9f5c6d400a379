import pytest
from pyspark.sql.functions import avg, col, struct

from lintel.llm.bloom import BlockedBloomFilter
from lintel.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from lintel.llm.urls import canonical_url, url_host, url_path
from tests.helpers import evaluate, make_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
]


def make_pages_df(spark, urls):
    return make_df(spark, PAGE_SCHEMA, list(enumerate(urls)))


def test_canonical_urls(spark):
    expected = {
        "HTTP://User:pw@Example.COM.:80": "http://example.com/",
        "https://example.com:443/a/./b/../c/..": "https://example.com/a/",
        "https://example.com:80/../A//b": "https://example.com:80/A//b",
        " http://h/%7euser/%2f%2E%zz%?b=2&utm_source=x&&a=%41#top\n": "http://h/~user/%2F.%zz%?a=A&b=2",
        "http://h?gclid=1": "http://h/",
        "http://[::1]:8080/é#x?y": "http://[::1]:8080/é",
        "http:///path": None,
        "example.com/path": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, expected) == expected


def test_extracts_host_and_path_without_canonicalizing(spark):
    expected = {
        "HTTP://É.Example.NET:80/En/x?q=/a#b": ("É.example.net:80", "/En/x"),
        "x?to=a://b#c://d/e": ("b", ""),
        "://h/a\nb": ("h", "/a\nb"),
        "example.net/en/": ("", ""),
        None: ("", ""),
    }
    assert (
        evaluate(spark, lambda url: struct(url_host(url), url_path(url)), expected)
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id < 20000 AS member", "concat('u', id) AS url"
    )
    probed_df = BlockedBloomFilter.of(urls_df.filter("member"), "url").probe(
        urls_df, "url", "hit"
    )
    hit_rates = dict(
        probed_df.groupBy("member").agg(avg(col("hit").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and 0 < hit_rates[False] < 0.01
    assert BlockedBloomFilter.of(urls_df, "url", max_blocks=3).table.count() == 3


@pytest.mark.parametrize("bits_per_url", [1, 12])
def test_exact_join_removes_false_positives_and_handles_skew(
    spark, any_route, bits_per_url
):
    crawled_urls = [
        f"https://site.org/{n}?utm_source=feed" for n in [*range(600), *[3] * 300]
    ]
    blocklist = [f"http://SITE.org/{n}#reported" for n in range(0, 9000, 3)]
    classified = classify_urls(
        make_pages_df(spark, crawled_urls),
        make_pages_df(spark, blocklist),
        bits_per_url=bits_per_url,
    ).collect()
    assert sorted(row.page_id for row in classified) == list(range(900))
    assert all(
        (row.verdict == BLOCK) == (int(row.path[1:]) % 3 == 0) for row in classified
    )
    assert (sum(row.possible_hit and not row.listed for row in classified) > 100) == (
        bits_per_url == 1
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = {
        "http://a.example.net/en/1": ("example.net/en/", ALLOW),
        "http://example.net/en": ("net/", BLOCK),
        "http://notexample.net/en/": ("net/", BLOCK),
        "http://NET/": ("net/", BLOCK),
        "http://example.net": (None, ALLOW),
        "http://internet/": (None, ALLOW),
        "http://example.com/DE/": (None, ALLOW),
        "http://example.com/fr/": (None, BLOCK),
    }
    blocklist_df = make_pages_df(
        spark, ["http://a.example.net/en/1", "http://example.com/fr/"]
    )
    classified_df = classify_urls(
        make_pages_df(spark, expected), blocklist_df, RULES
    ).orderBy("page_id")
    assert [(row.rule, row.verdict) for row in classified_df.collect()] == list(
        expected.values()
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    long_url = "http://h/" + "a/" * 20_000
    rows = [
        (1, None),
        (2, ""),
        (None, "http://h/x"),
        (3, "http://h/x"),
        (3, "http://h/x"),
        (4, long_url),
    ]
    edge_case_df = with_conflicting_columns(make_df(spark, PAGE_SCHEMA, rows))
    empty_df = make_pages_df(spark, [])
    expected = [
        (None, BLOCK),
        (1, ALLOW),
        (2, ALLOW),
        (3, BLOCK),
        (3, BLOCK),
        (4, BLOCK),
    ]
    assert (
        collect_sorted(
            classify_urls(edge_case_df, edge_case_df, RULES), "page_id", "verdict"
        )
        == expected
    )
    assert collect_sorted(classify_urls(edge_case_df, empty_df), "verdict") == [
        (ALLOW,)
    ] * len(rows)
    assert classify_urls(empty_df, edge_case_df).collect() == []
