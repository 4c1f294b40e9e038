"""Test URL canonicalisation and filtering. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, to_sorted_tuples
from tests.llm.corpora import collect_by_id
from trunkline.llm import bloom
from trunkline.llm.frames import ScratchStorage
from trunkline.llm.urls import UrlRule, canonical_url, filter_urls


def make_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr(
        "id", "concat('http://site.example/', id) AS url"
    )


def test_equivalent_urls_share_one_canonical_form(spark):
    expected = {
        "HTTPS://user@WWW.Site.example.:443/a/index.html?utm_source=x&b=2&&a=1#top": "site.example/a?a=1&b=2",
        "http://site.example/a/?a=1&b=2&ref=feed": "site.example/a?a=1&b=2",
        "http://site.example:8080/A?reference=1": "site.example:8080/A?reference=1",
        "http://site.example/#a?b": "site.example",
        "site.example/a": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_bloom_filter(
        make_urls_df(spark, 5000).select("url"), 16, ScratchStorage(spark, "test")
    )
    candidates_df = bloom_filter.probe(
        make_urls_df(spark, 55_000), "url", "possible"
    ).filter("possible")
    assert candidates_df.filter("id < 5000").count() == 5000
    assert candidates_df.filter("id >= 5000").count() < 150


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    result_df = filter_urls(
        make_urls_df(spark, 3000), make_urls_df(spark, 0, 3000, 5).select("url")
    )
    assert (
        collect_by_id(result_df, "verdict")
        == ["block", "allow", "allow", "allow", "allow"] * 600
    )


def test_longest_matching_rule_overrides_shorter_rules_and_block_list(spark):
    rules = [
        UrlRule("block", "example"),
        UrlRule("allow", "a.example", "/ok/"),
        UrlRule("allow", "tie"),
        UrlRule("block", "tie"),
    ]
    expected = {
        "http://example/": ("example/", "block"),
        "http://b.A.example/ok/page": ("a.example/ok/", "allow"),
        "http://ba.example/ok/": ("example/", "block"),
        "http://a.example/OK/": ("example/", "block"),
        "http://counterexample/": (None, "allow"),
        "http://example?/": (None, "allow"),
        "http://tie/": ("tie/", "block"),
    }
    block_list = make_df(spark, "entry string", [("https://b.a.example/ok/page",)])
    rows = filter_urls(
        make_df(spark, "url string", [(url,) for url in expected]), block_list, rules
    ).collect()
    assert {row.url: (row.rule, row.verdict) for row in rows} == expected
    assert [row.host for row in rows if row.listed] == ["b.a.example"]


@pytest.mark.parametrize(
    "entries",
    [[None, "", "junk", "http://bad.example", "https://www.bad.example/"], []],
)
def test_handles_edge_case_rows(spark, entries):
    long_path = "/" + "a" * 100_000
    urls = [
        None,
        "",
        "junk",
        "http://bad.example/",
        "http://bad.example/",
        f"http://ok.example{long_path}?{'a&' * 50_000}",
    ]
    pages_df = make_df(
        spark,
        "url string, HOST int, verdict int, block int, words int",
        [(url, 1, 2, 3) for url in urls],
    )
    block_list = make_df(spark, "url string", [(entry,) for entry in entries])
    assert to_sorted_tuples(
        filter_urls(pages_df, block_list), "host", "path", "verdict", "block", "words"
    ) == [
        *[("", "", "allow", 3, None)] * 3,
        *[("bad.example", "/", "block" if entries else "allow", 3, None)] * 2,
        ("ok.example", long_path, "allow", 3, None),
    ]
    assert filter_urls(pages_df.limit(0), block_list).isEmpty()
