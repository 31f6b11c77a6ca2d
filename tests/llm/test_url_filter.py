from random import Random

import numpy as np
import pytest

from tenantsync.llm import url_filter
from tenantsync.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    host_edges,
    host_reputation,
)
from tests.helpers import collect_multiset, create_df
from tests.llm.corpus import with_clashing_columns


def pages(spark, *rows):
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", *rows)
    )


def make_html_links(*hosts):
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def expected_seed_share(adjacency, seeds, steps):
    damped_transition = (
        0.85 * (adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)).T
    )
    propagation = sum(
        np.linalg.matrix_power(damped_transition, power) for power in range(steps + 1)
    )
    return propagation @ seeds / propagation.sum(axis=1)


def test_propagation_matches_matrix_powers_when_skewed_hosts_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "EDGES_PER_SLICE", 3)
    rng, adjacency = Random(1), np.zeros((20, 20))
    edges = {(0, target) for target in range(1, 18)} | {
        tuple(rng.sample(range(18), 2)) for _ in range(30)
    }
    adjacency[tuple(zip(*edges))] = 1
    edges_df = create_df(
        spark,
        "source string, target string",
        *((str(src), str(dst)) for src, dst in edges),
        ("1", None),
    )
    seeds_df = create_df(
        spark,
        "host string, trusted double, blocked double",
        ("0", 1.0, None),
        ("7", 0.0, 0.5),
        ("19", 0, 1),
    )
    expected_trust = expected_seed_share(adjacency, np.eye(20)[0], 7)
    expected_distrust = expected_seed_share(
        adjacency.T, np.eye(20)[7] / 2 + np.eye(20)[19], 7
    )
    actual = host_reputation(edges_df, seeds_df, steps=7).collect()
    assert sorted(int(row.host) for row in actual) == [*range(18), 19]
    for host, *scores in actual:
        assert scores == pytest.approx(
            [expected_trust[int(host)], expected_distrust[int(host)]], abs=1e-8
        )


def test_blocks_host_linking_to_spam_unless_trust_outweighs_distrust(spark):
    html_by_host = {
        "spam.test": make_html_links("victim.test"),
        "scam.test": None,
        "booster.test": make_html_links("SPAM.test"),
        "reporter.test": make_html_links("scam.test"),
        "good.test": make_html_links("reporter.test"),
        "fine.test": make_html_links("reporter.test"),
        "victim.test": "",
    }
    rules = [UrlRule(f"{name}.test", "", BLOCK) for name in ("spam", "scam")]
    rules += [UrlRule(f"{name}.test", "", ALLOW) for name in ("good", "fine")]
    result_df = filter_urls(
        pages(
            spark,
            *((1, f"http://{host}/", html) for host, html in html_by_host.items()),
        ),
        rules,
        steps=3,
    )
    blocked = collect_multiset(result_df.filter("verdict = 'block'"), "host", "rule")
    assert blocked == {
        ("spam.test", "spam.test"): 1,
        ("scam.test", "scam.test"): 1,
        ("booster.test", None): 1,
    }


def test_builds_edges_from_links_and_parent_domains(spark):
    html = (
        "<a href=//b.test>x</a> <A\nHREF='/own'>y</A> <a data-href=//c.test> <img src=//d.test>"
        + "<a " * 100_000
    )
    edges_df = host_edges(
        pages(
            spark,
            (1, "http://x.y.a.test/", html + make_html_links("e.test")),
            (2, "http://10.0.0.1/", ""),
        )
    )
    parent_edges = {("x.y.a.test", "y.a.test"), ("y.a.test", "a.test")}
    assert set(collect_multiset(edges_df)) == {
        ("x.y.a.test", "b.test"),
        ("x.y.a.test", "e.test"),
        *parent_edges,
        *(edge[::-1] for edge in parent_edges),
    }


def test_rule_precedence_and_url_edge_cases(spark):
    rules = [
        UrlRule("net", "/", ALLOW),
        UrlRule("net", "/", BLOCK),
        UrlRule("example.net", "/en/", ALLOW),
    ]
    expected = {
        "HTTP://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://É.net?u=http://b.net/": ("É.net", "", None, ALLOW),
        "example.net/de/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [(i or None, url, None) for i, url in enumerate(expected)]
    actual = collect_multiset(
        filter_urls(pages(spark, *rows, *rows), rules, steps=1),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert actual == {(page_id, *expected[url]): 2 for page_id, url, _ in rows}


def test_handles_empty_pages_and_rules(spark):
    assert filter_urls(pages(spark), [], steps=1).isEmpty()
