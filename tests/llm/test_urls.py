"""All sites and pages in these tests are synthetic."""

import random

import pytest

from gridledger.llm import urls
from tests.llm.corpus import table

pytestmark = pytest.mark.usefixtures("built_in_functions_only")

PAGES_SCHEMA = "page_id long, url string, html string, host string"
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("allow", "www.example.org", "/es/ok"),
    ("block", "Bad.Test", None),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    (None, "net", "/"),
    ("block", None, "/"),
]


def run_url_filter(spark, pages, redirects=()):
    rules_df = table(spark, "verdict string, host string, path string", RULES)
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, html, "clash") for page_id, (url, html) in enumerate(pages)],
    )
    result = urls.judge_urls(
        pages_df, rules_df, table(spark, "url string, target string", redirects)
    )
    return [row[1:] for row in result.orderBy("page_id").collect()]


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "bad.test"
    cases = {
        "https://M.Example.ORG/es/1?x=/en#y": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://www.example.org/es/okay": (
            "www.example.org",
            "/es/okay",
            "www.example.org/es/ok",
            "allow",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?to=http://bad.test/": ("example.org", "", None, "allow"),
        "http://É.bad.test#/x": ("É.bad.test", "", "bad.test", "block"),
        f"http://{long_host}/": (long_host, "/", "bad.test", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "http://example.net/": ("example.net", "/", None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(spark, [(url, None) for url in cases] * 2)
        == [(*row, None) for row in cases.values()] * 2
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_link = '<link rel="canonical" href="https://bad.test/x?a=1&amp;b=2">'
    cases = [
        ("http://a.test/1", "<p>" * 300_000 + blocked_link, "block"),
        ("https://a.test/1#top", None, "block"),
        ("http://a.test/d/e/2", "<LINK HREF='../.././1' REL=canonical>", "block"),
        (
            "http://b.test/",
            '<meta content="0; URL=//a.test/d/e/2" http-equiv="refresh">',
            "block",
        ),
        ("http://example.org/en/", blocked_link, "allow"),
        ("http://hop.test/0", None, "block"),
        ("http://landing.test/", None, "block"),
        ("http://a.test/1?other", None, "allow"),
        (
            "http://c.test/",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>",
            "allow",
        ),
        ("http://d.test/", '<link rel="stylesheet" href="http://bad.test/x">', "allow"),
        (None, blocked_link, "allow"),
    ]
    redirect_chain = [(f"http://hop.test/{hop}", f"{hop + 1}") for hop in range(40)]
    blocked_redirects = [
        ("http://hop.test/40", "http://bad.test/"),
        ("http://bad.test/go", "http://landing.test/"),
    ]
    edge_case_redirects = [
        (None, "http://bad.test/"),
        *(("http://d.test/", target) for target in (None, "/", "mailto:x")),
    ]
    rows = run_url_filter(
        spark,
        [case[:2] for case in cases],
        redirect_chain + blocked_redirects + edge_case_redirects,
    )
    assert [row[3] for row in rows] == [case[2] for case in cases]
    assert [row[4] for row in rows[3:6]] == ["bad.test/x?a=1&b=2", None, "bad.test/"]


def test_block_propagation_matches_breadth_first_search(spark):
    rng = random.Random(19)
    verdict_by_host = {
        "bad.test": "block",
        "good.org": "allow",
        "a.test": None,
        "b.test": None,
    }
    hosts = rng.choices(list(verdict_by_host), weights=[1, 4, 10, 10], k=400)
    page_urls = [f"http://{host}/{node}" for node, host in enumerate(hosts)]
    edges = [
        (node, (node + rng.randint(-5, 5)) % 400)
        for node in rng.choices(range(400), k=330)
    ]
    visited = {
        node for node, host in enumerate(hosts) if verdict_by_host[host] == "block"
    }
    while (
        frontier := {node for edge in edges if visited & set(edge) for node in edge}
        - visited
    ):
        visited |= frontier
    crawled = range(0, 400, 2)
    redirects = [(page_urls[source], page_urls[target]) for source, target in edges]
    rows = run_url_filter(
        spark, [(page_urls[node], None) for node in crawled], redirects
    )
    expected = [
        verdict_by_host[hosts[node]] or ("block" if node in visited else "allow")
        for node in crawled
    ]
    assert [row[3] for row in rows] == expected
    assert sum(row[4] is not None for row in rows) > 20


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []) == []
