"""Test URL canonicalization and allow/block classification on synthetic URLs."""

import pytest
from pyspark.sql.functions import col, count, count_if, lit

from curbscore.llm.urls import BlockedBloomFilter, UrlRule, canonical_url, classify_urls
from tests.support import assert_rows, collect_rows

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "tie.org"),
    UrlRule("block", "tie.org"),
]


def create_pages_df(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string")
    return df.withColumns(
        {name: lit(0) for name in ("host", "rule", "listed", "block")}
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        " HTTPS://guest@WWW.Example.com.:443//a//b/#top": "example.com/a/b",
        "http://example.com/?utm_source=x&z=1&a=2": "example.com?a=2&z=1",
        "http://example.com:8080/%7e%41%2f%zz%?&": "example.com:8080/~A%2F%zz%",
        "http://example.com?next=http://other.example/": "example.com?next=http://other.example/",
        "http:///path": None,
        "example.com/a": None,
        "": None,
        None: None,
    }
    pages_df = create_pages_df(spark, enumerate(cases))
    assert (
        dict(collect_rows(pages_df.select("url", canonical_url(col("url"))))) == cases
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://É.subnet/#://x.net/": ("É.subnet", "/", None, "allow"),
        "http://tie.org/": ("tie.org", "/", "tie.org/", "block"),
        "https://www.example.com/bad/#x": ("www.example.com", "/bad/", None, "block"),
        f"http://example.com{long_path}": ("example.com", long_path, None, "allow"),
        **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
    }
    blocklist = ["http://example.com/bad"] * 2 + [
        "http://a.example.net/en/1?q",
        "",
        None,
    ]
    rows = [*enumerate(cases), *[(None, "https://www.example.com/bad/#x")] * 2]
    classified_df = classify_urls(
        create_pages_df(spark, rows),
        create_pages_df(spark, enumerate(blocklist)),
        RULES,
    )
    assert_rows(
        classified_df.drop("canonical_url", "listed"),
        [(page_id, *cases[url]) for page_id, url in rows],
    )


@pytest.mark.parametrize("max_broadcast_blocks", [0, 1000])
def test_exact_join_removes_false_positives_of_undersized_bloom_filter(
    spark, max_broadcast_blocks
):
    path_ids = [*range(2000), *[0] * 1000]
    pages_df = create_pages_df(
        spark, enumerate(f"http://example.com/{path_id}" for path_id in path_ids)
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("page_id % 4 = 0"), (), 2, max_broadcast_blocks
    )
    expected = enumerate("allow" if path_id % 4 else "block" for path_id in path_ids)
    assert_rows(classified_df.select("page_id", "verdict"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000), bits_per_key=16)
    hits_df = bloom.probe(spark.range(120_000), "id", "hit", 1000).filter("hit")
    true_positives, total_hits = hits_df.agg(
        count_if(col("id") < 20_000), count("*")
    ).first()
    assert true_positives == 20_000 and 0 < total_hits - true_positives < 300


def test_handles_empty_pages_or_blocklist(spark):
    non_empty_df = create_pages_df(spark, [(1, "http://example.com/")])
    empty_df = create_pages_df(spark, [])
    assert collect_rows(classify_urls(non_empty_df, empty_df).select("verdict")) == [
        ("allow",)
    ]
    assert classify_urls(empty_df, non_empty_df).isEmpty()
