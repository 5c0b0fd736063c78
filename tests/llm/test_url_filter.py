"""Tests for URL parsing, rule matching and block propagation to aliases. All hosts are made up."""

from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from feedaudit.llm.queries import URL_RULES
from feedaudit.llm.url_filter import drop_blocked, classify_urls, build_rule_table
from feedaudit.llm.urls import address_of, extract_alias_targets, resolve_url
from tests.llm.support import get_executed_plan, table
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
BASE_URL = "http://a.test/b/c/d;p?q"


def make_canonical_link_html(url):
    return f'<head><link rel="canonical" href="{url}"></head>'


def evaluate(spark, build_expression, values):
    df = table(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", build_expression(F.col("value"))).collect())


def test_resolve_url_matches_urljoin(spark):
    references = (
        "g ./g g/ /g //g.test ?y g?y#s #s . .. ../ ../g ../../g ../../../g /./g g/../h"
    )
    references = [*references.split(), "https://other.test/x", "g.", "..g", "g?y/../x"]

    resolved = evaluate(
        spark, lambda value: resolve_url(F.lit(BASE_URL), value), references
    )

    assert resolved == {
        reference: urljoin(BASE_URL, reference) for reference in references
    }


def test_url_variants_are_normalized(spark):
    expected = {
        "HTTPS://A.test:443?utm_source=x#top": "a.test/",
        "http://a.test/P?gclid=1&page=2&utm_x=3": "a.test/P?page=2",
        "http://a.test:8080/p?": "a.test:8080/p",
        "a.test/p": None,
        None: None,
    }

    assert evaluate(spark, address_of, expected) == expected


def test_extracts_canonical_links_and_meta_refreshes_from_markup_variants(spark):
    expected = {
        make_canonical_link_html(" /x?a=1&amp;b=2 "): ["http://a.test/x?a=1&b=2"],
        "<LINK\nHREF=/x REL='alternate Canonical'>": ["http://a.test/x"],
        """<meta content="5; URL='e'" http-equiv=Refresh>""": ["http://a.test/b/c/e"],
        '<meta http-equiv="refresh" content="30"><link rel=stylesheet href=/s>': [],
        f"<!-- {make_canonical_link_html('/x')} --><script>'{make_canonical_link_html('/x')}'</script>": [],
        '<link data-rel="canonical" href="/x"><link rel="canonical" href="">': [],
        "<link " * 20_000 + "<!--" * 20_000: [],
        None: None,
    }

    assert (
        evaluate(
            spark, lambda html: extract_alias_targets(F.lit(BASE_URL), html), expected
        )
        == expected
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://Example.COM/en/a?b/#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "http://net/es": ("net", "/es", None, "allow"),
        "a://b.org/c://d.net/es/": ("b.org", "/c://d.net/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in expected] * 2
    pages = table(spark, rows, PAGES_SCHEMA).withColumns(
        {"host": F.lit(1), "rule": F.lit(1)}
    )

    classified = classify_urls(pages, build_rule_table(spark, URL_RULES))

    assert classified.count() == len(rows)
    assert {row.url: row[1:5] for row in classified.collect()} == expected
    assert "Python" not in get_executed_plan(classified)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    refresh_html = (
        '<meta http-equiv="refresh" content="0;url=https://mirror.test/1#top">'
    )
    rows = [
        (1, "http://bad.test/1", make_canonical_link_html("http://named.test/")),
        (2, "http://named.test/", ""),
        (
            3,
            "http://mirror.test/1?utm_source=feed",
            make_canonical_link_html("//bad.test/1"),
        ),
        (4, "http://hop.test/", refresh_html),
        (5, "http://good.test/", make_canonical_link_html("http://bad.test/1")),
        (6, "http://short.test/x", None),
        (7, "http://clean.test/a", make_canonical_link_html("/b")),
        (8, None, make_canonical_link_html("http://bad.test/1")),
        (9, "http://tied.test/", None),
    ]
    pages = table(spark, rows, PAGES_SCHEMA).withColumn("verdict", F.lit("own"))
    base_rules = [("block", "bad.test"), ("allow", "good.test/")]
    rules = build_rule_table(
        spark, [*base_rules, ("block", "tied.test"), ("allow", "tied.test")]
    )
    hops = [
        ("http://short.test/x", "http://t.test/"),
        ("http://t.test/", "http://bad.test/unseen"),
    ]
    redirects = table(spark, hops, "url string, target string")

    classified = classify_urls(pages, rules, redirects)

    assert collect_sorted_rows(
        classified, "page_id", "rule", "verdict", "blocked_by"
    ) == [
        (1, "bad.test", "block", None),
        *((page_id, None, "block", "bad.test") for page_id in (2, 3, 4)),
        (5, "good.test/", "allow", None),
        (6, None, "block", "bad.test"),
        *((page_id, None, "allow", None) for page_id in (7, 8)),
        (9, "tied.test", "allow", None),
    ]
    allowed_pages = drop_blocked(pages, rules, redirects)
    assert collect_sorted_rows(allowed_pages) == collect_sorted_rows(
        pages.filter("page_id IN (5, 7, 8, 9)")
    )


def test_empty_rule_table_allows_all_urls(spark):
    pages = table(spark, [(1, "http://a.test/", None)], PAGES_SCHEMA)

    assert classify_urls(pages, build_rule_table(spark, [])).first().verdict == "allow"


def test_rejects_unknown_rule_action(spark):
    with pytest.raises(ValueError, match="deny"):
        build_rule_table(spark, [("deny", "a.test/")])
