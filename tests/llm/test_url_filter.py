"""Tests for URL filtering. All sites and pages are synthetic."""

import pytest
from pyspark.sql import functions as F

from registry_lake.llm import url_filter
from registry_lake.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    RuleIndex,
    host_and_path,
    normalised,
)

RULES = [
    Rule(BLOCK, "bad.test"),
    Rule(ALLOW, "bad.test", "/ok/"),
    Rule(ALLOW, "good.test"),
]
PAGES = "url string, html string"
ALIASES = "url string, target string"


@pytest.mark.parametrize(
    "url, host, path, rule",
    [
        ("http://WWW.Bad.test/OK/?a/b#c", "www.bad.test", "/OK/", "bad.test/"),
        ("https://a.b.bad.test/ok/x", "a.b.bad.test", "/ok/x", "bad.test/ok/"),
        ("http://notbad.test/", "notbad.test", "/", None),
        ("http://bad.test?x=/", "bad.test", "", None),
        ("x://É.test/a://bad.test/", "É.test", "/a://bad.test/", None),
        ("bad.test/", "", "", None),
        (None, "", "", None),
    ],
)
def test_matches_longest_rule_for_host_or_parent_domain(url, host, path, rule):
    assert host_and_path(url) == (host, path)
    matched_rule = RuleIndex(RULES).fitting(host, path)
    assert (matched_rule and matched_rule.name) == rule


def test_allow_rule_takes_precedence_on_tie():
    rule_index = RuleIndex([Rule(BLOCK, "a.test"), Rule(ALLOW, "test", "/x/")])
    assert rule_index.fitting("a.test", "/x/").verdict == ALLOW


def test_equivalent_urls_normalize_to_same_value():
    canonical = normalised("http://a.test/b/c?page=2")
    assert (
        normalised(" https://me@A.test.:443/x/../%62/./c?utm_source=f&page=2#top")
        == canonical
    )
    assert (
        normalised("http://a.test:8080/b/c?page=2")
        != canonical
        != normalised("http://a.test/b/c")
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    link = "<link href='../c?x=1&amp;y=2' REL=canonical>"
    pages = [
        ("http://a.test/a/b", "x" * 500_000 + link),
        ("http://b.test/", '<meta content="0; URL=//c.test/" http-equiv="Refresh">'),
        (
            "http://c.test/",
            f"<!-- {link} --><script>{link}</script><link rel=icon href=/i>",
        ),
        ("http://d.test/", "<link rel=canonical href=http://[broken>"),
        ("http://e.test/", None),
        (None, link),
    ]
    assert dict(
        url_filter.extract_aliases(spark.createDataFrame(pages, PAGES)).collect()
    ) == {
        "http://a.test/a/b": "http://a.test/c?x=1&y=2",
        "http://b.test/": "http://c.test/",
        "http://d.test/": None,
    }


def test_block_propagates_to_aliases_unless_one_is_allowed(spark, as_at_scale):
    aliases = [
        (f"http://hop.test/{n}", f"https://hop.test/{n + 1}#x") for n in range(40)
    ]
    aliases += [(f"http://fan.test/{n}", "http://hop.test/40") for n in range(40)]
    aliases += [
        ("http://hop.test/40", "http://bad.test/never-crawled"),
        (None, "http://bad.test/"),
    ]
    aliases += [("http://both.test/", "http://bad.test/")]
    aliases += [("http://good.test/", "http://both.test")]
    aliases += [("http://ring.test/a", "http://ring.test/b")] * 2
    aliases += [
        ("http://ring.test/b", "http://ring.test/a"),
        ("junk", "http://bad.test/j"),
    ]
    expected = [
        ("http://hop.test/0?utm_source=x", None, BLOCK, "bad.test/"),
        *[("http://fan.test/7", None, BLOCK, "bad.test/")] * 5,
        ("http://bad.test:80", None, BLOCK, "bad.test/"),
        ("http://both.test/", None, ALLOW, "good.test/"),
        ("http://bad.test/", "bad.test/", BLOCK, None),
        ("http://bad.test/ok/", "bad.test/ok/", ALLOW, None),
        *[(url, None, ALLOW, None) for url in ("http://ring.test/a", "junk", "", None)],
    ]
    pages_df = spark.createDataFrame([(row[0], None) for row in expected], PAGES)
    pages_df = pages_df.withColumns(
        {"_address": F.lit("mine"), "verdict": F.lit("old")}
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df, RULES, spark.createDataFrame(aliases, ALIASES)
    )
    actual_df = verdicts_df.filter("_address = 'mine'").select(
        "url", "rule", "verdict", "alias_rule"
    )
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(spark):
    pages_df = spark.createDataFrame([], PAGES)
    assert (
        url_filter.apply_url_rules(
            pages_df, [], url_filter.extract_aliases(pages_df)
        ).collect()
        == []
    )
