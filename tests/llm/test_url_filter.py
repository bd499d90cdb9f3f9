"""Tests for the URL filter. All sites and pages are synthetic."""

import random

import pytest

from shelfmate.llm import queries
from shelfmate.llm.components import components
from shelfmate.llm.url_filter import classify_pages, build_rule_table
from shelfmate.sources import scratch
from tests.compare import collect_rows
from tests.llm.samples import records, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def run_url_filter(spark, pages, redirects=None, rules=queries.URL_RULES):
    pages_df = spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)], PAGE_SCHEMA
    )
    redirects_df = redirects and spark.createDataFrame(
        redirects, "url string, target string"
    )
    classified_df = classify_pages(
        with_conflicting_columns(pages_df), build_rule_table(spark, rules), redirects_df
    )
    return sorted(records(classified_df), key=lambda row: row["page_id"])


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        ("https://a.com/x", "a.com", "/x", "com/", "allow"),
        (
            "http://M.Example.COM/en/1?q=/#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "ws://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://net/es/://com/", "net", "/es/://com/", "net/es/", "block"),
        ("http://net/es/://com/", "net", "/es/://com/", "net/es/", "block"),
        ("http://a.net?/es/", "a.net", "", None, "allow"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        (
            "http://tie.org/" + "x" * 50_000,
            "tie.org",
            "/" + "x" * 50_000,
            "tie.org/",
            "allow",
        ),
        ("a.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [*queries.URL_RULES, ("block", "tie.org/"), ("allow", "TIE.org/")]
    actual = run_url_filter(spark, [(url, None) for url, *_ in cases], rules=rules)
    columns = "url", "host", "path", "rule", "verdict"
    assert [tuple(row[column] for column in columns) for row in actual] == cases


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    def build_canonical_html(target):
        return f'<head><LINK href="{target}" rel="Canonical"></head>'

    pages = [
        ("https://a.org/1", build_canonical_html("//x.net/es/1?a=1&amp;b=2#part")),
        ("https://a.org/dir/2", "<meta http-equiv=refresh content='0; URL=../1'>"),
        ("https://good.com/3", build_canonical_html("http://A.org/1")),
        ("https://b.org/4", ""),
        ("https://c.org/5", f"<!-- {build_canonical_html('https://x.net/es/1')} -->"),
        (
            "https://c.org/6",
            f"<script>'{build_canonical_html('https://x.net/es/1')}'</script>",
        ),
        (
            "https://c.org/7",
            build_canonical_html("https://good.com/7")
            + build_canonical_html("http://[broken"),
        ),
        (None, build_canonical_html("https://x.net/es/1") + "<!--" * 20_000),
    ]
    hops = [
        "https://b.org/4",
        *(f"https://hop.org/{i}" for i in range(40)),
        "https://good.com/3",
    ]
    actual = run_url_filter(
        spark, pages, [*zip(hops, hops[1:]), (None, "https://x.net/es/1"), ("junk", "")]
    )
    assert [row["verdict"] for row in actual] == [
        "block",
        "block",
        "allow",
        "block",
        *["allow"] * 4,
    ]
    assert [row["blocked_alias"] for row in actual[1:3]] == ["x.net/es/1?a=1&b=2", None]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert run_url_filter(spark, [], rules=[]) == []


def test_rejects_invalid_rule_action(spark):
    with pytest.raises(ValueError, match="allow or block"):
        build_rule_table(spark, [("deny", "com/")])


def test_connected_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MIN_ROWS_PER_TASK", 50)
    chain = random.Random(0).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (7, None),
        (900, 900),
    ]
    components_df = components(spark.createDataFrame(edges, "a int, b int")).frame
    expected = [(node, min(chain)) for node in chain]
    expected += [(node, 200) for node in [*range(200, 400), 500]]
    assert sorted(collect_rows(components_df)) == sorted(expected)
