"""Test URL rule matching and block propagation across aliases. All sites and pages are synthetic."""

from collections import Counter
from urllib.parse import urldefrag, urljoin

from pyspark.sql import functions as F

from tendermill.llm import urls
from tendermill.llm.production import URL_RULES
from tendermill.llm.url_filter import classify_pages, create_rule_table
from tests.llm.corpus import row_multiset, table, with_colliding_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_with_canonical_link(href: str) -> str:
    return f'<html><head><link href="{href}" rel="canonical"></head></html>'


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://example.org/es/a?x=1": (
            "example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "http://Blog.EXAMPLE.org/en/123#top": (
            "blog.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://a.com/fr/x": ("a.com", "/fr/x", "com/fr/", "allow"),
        "http://other.org?next=http://a.com/de/": ("other.org", "", None, "allow"),
        "http://a.com.net/de/": ("a.com.net", "/de/", None, "allow"),
        "http://É.com:8080/de/": ("É.com:8080", "/de/", None, "allow"),
        "file:///de/x": ("", "/de/x", None, "allow"),
        "a.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = table(
        spark,
        [(page_id, url, None) for page_id, url in enumerate(expected)],
        PAGES_SCHEMA,
    )
    classified_df = classify_pages(
        pages_df, create_rule_table(spark, URL_RULES)
    ).select("url", "host", "path", "rule", "verdict")
    assert row_multiset(classified_df) == Counter(
        (url, *row) for url, row in expected.items()
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rules_df = create_rule_table(
        spark, [("block", "spam.test", "/"), ("allow", "good.test", "/")]
    )
    pages = [
        (
            1,
            "http://a.test/1",
            make_html_with_canonical_link("https://SPAM.test/x#part"),
        ),
        (2, "http://a.test/sub/2", "<META HTTP-EQUIV=Refresh CONTENT='0; URL=../1'>"),
        (3, "http://short.test/3", ""),
        (4, "https://www.a.test/1/?utm_source=feed", None),
        (5, "http://good.test/5", make_html_with_canonical_link("//spam.test/x")),
        (
            6,
            "http://b.test/6",
            f"<!-- {make_html_with_canonical_link('//spam.test/x')} --><script>'{make_html_with_canonical_link('//spam.test/x')}'</script>",
        ),
        (
            7,
            "http://b.test/7",
            '<link rel="stylesheet" href="//spam.test/x"><a href="//spam.test/x">canonical</a>',
        ),
        (8, "http://b.test/8", make_html_with_canonical_link("/7")),
        (9, "http://a.test/1?page=2", None),
        (
            10,
            "http://c.test/10",
            "<p>filler</p>" * 50_000
            + make_html_with_canonical_link("http://short.test/3"),
        ),
    ]
    hops = [
        "http://short.test/3",
        *(f"http://hop.test/{i}" for i in range(12)),
        "http://a.test/sub/2",
    ]
    redirects_df = table(
        spark,
        [*zip(hops, hops[1:]), (None, hops[0])],
        "source_url string, target_url string",
    )
    classified_df = classify_pages(
        table(spark, pages, PAGES_SCHEMA), rules_df, redirects_df
    )
    assert set(row_multiset(classified_df, "page_id", "verdict", "blocked_alias")) == {
        *((page_id, "block", "spam.test/x") for page_id in (1, 2, 3, 4, 10)),
        *((page_id, "allow", None) for page_id in (5, 6, 7, 8, 9)),
    }


def test_relative_url_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//x.test/g",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../..",
        "../../../g",
        "g/../h",
    ]
    references_df = table(
        spark,
        [(reference,) for reference in [*references, "mailto:someone"]],
        "reference string",
    )
    actual = dict(
        references_df.select(
            "reference", urls.resolve_url(F.lit(base_url), F.col("reference"))
        ).collect()
    )
    expected = {
        reference: urldefrag(urljoin(base_url, reference)).url.removeprefix("http")
        for reference in references
    }
    assert actual == expected | {"mailto:someone": None}


def test_handles_edge_case_rules_and_pages(spark):
    rules = [
        ("block", "Tie.test", "/"),
        ("allow", "tie.test", "/"),
        ("block", "any.test", None),
        ("block", None, "/"),
    ]
    rules += [(None, "x.test", "/"), ("ponder", "x.test", "/"), rules[2]]
    pages = [
        (1, "http://tie.test/", None),
        (None, "http://any.test", "<"),
        (3, None, make_html_with_canonical_link("//any.test/")),
    ]
    pages += [pages[1], (4, "http://x.test/", make_html_with_canonical_link(""))]
    pages_df = with_colliding_columns(
        table(spark, pages, PAGES_SCHEMA), "host", "rule", "verdict", "action"
    )
    assert row_multiset(
        classify_pages(pages_df, create_rule_table(spark, rules)),
        "page_id",
        "rule",
        "verdict",
    ) == {
        (1, "tie.test/", "allow"): 1,
        (None, "any.test", "block"): 2,
        (3, None, "allow"): 1,
        (4, None, "allow"): 1,
    }


def test_handles_empty_pages_or_rules(spark):
    assert classify_pages(
        table(spark, [], PAGES_SCHEMA), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    single_page_df = table(spark, [(1, "http://a.com/de/", None)], PAGES_SCHEMA)
    assert row_multiset(
        classify_pages(
            single_page_df, create_rule_table(spark, []), assume_usual_redirects=False
        ),
        "verdict",
    ) == {("allow",): 1}
