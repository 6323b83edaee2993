"""Tests for URL classification. All hosts and URLs are synthetic."""

import random

import numpy as np
import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, rows, tuples, with_conflicting_columns
from wardhouse.llm import jobs, urls
from wardhouse.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    compute_host_scores,
    classify_urls,
)
from wardhouse.sources.literals import create_local_dataframe


def pages(spark, page_rows):
    return create_local_dataframe(
        spark, page_rows, "page_id long, url string, html string"
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
        "http://m.www.example.com/en/1": (
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/#x": ("net", "/fr/", "net/fr/", BLOCK),
        "http://Über.com?to=http://example.net/es/": ("Über.com", "", None, ALLOW),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
        "example.net/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = jobs.classify_pages(
        pages(spark, [(n, url, None) for n, url in enumerate(cases)])
    )
    assert [row[1:5] for row in tuples(classified_df)] == list(cases.values())


def test_extracts_links_from_anchor_tags(spark):
    html = """<A class=x HREF='HTTPS://B.test/p'><a href=//c.test><a href="/d.test"><a data-href="//e.test">
        <img src="http://f.test/i"><a href="http://c.test?x"> http://g.test"""
    assert tuples(extract_host_links(pages(spark, [(1, "http://a.test/", html)]))) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_host_scores_match_closed_form_solution(spark, monkeypatch):
    monkeypatch.setattr(urls, "LINKS_PER_PART", 4)
    rng = random.Random(0)
    links = [(rng.randrange(30), rng.randrange(40)) for _ in range(70)] + [
        (0, n) for n in range(40)
    ]
    seeds = [(0, ALLOW, 1.0), (5, ALLOW, 3.0), (35, BLOCK, 1.0), (7, BLOCK, 1.0)]
    adjacency = np.zeros((40, 40))
    adjacency[tuple(zip(*links))] = 1
    np.fill_diagonal(adjacency, 0)
    expected = []
    for verdict, matrix in ((ALLOW, adjacency), (BLOCK, adjacency.T)):
        restart = [
            sum(weight for *seed, weight in seeds if seed == [host, verdict])
            for host in range(40)
        ]
        ranks = np.linalg.solve(
            np.eye(40) - 0.5 * (matrix / matrix.sum(1, keepdims=True).clip(1)).T,
            restart,
        )
        expected.append(ranks / ranks.mean())
    scores_df = compute_host_scores(
        create_local_dataframe(
            spark,
            [(f"{a:02}", f"{b:02}") for a, b in links] + [(None, "01")],
            "source string, target string",
        ),
        create_local_dataframe(
            spark,
            [(f"{host:02}", *rest) for host, *rest in seeds],
            "host string, verdict string, weight double",
        ),
        damping=0.5,
        tolerance=1e-4,
    )
    assert np.array([row[1:] for row in tuples(scores_df)]) == pytest.approx(
        np.transpose(expected), abs=40 * 1e-4
    )


def test_distrust_propagates_backward_and_trust_forward(spark, assert_native):
    links = {
        "good": "friend",
        "friend": "bad",
        "farm": "bad",
        "feeder": "farm",
        "bad": "victim",
        "victim": "victim",
    }
    links |= {f"quiet{n}": f"quiet{n}" for n in range(10)}
    page_rows = [
        (n, f"http://{host}.test/", f'<a href="//{target}.test">')
        for n, (host, target) in enumerate(links.items())
    ]
    classified_df = classify_urls(
        pages(spark, page_rows), [Rule(ALLOW, "good.test"), Rule(BLOCK, "bad.test")]
    )
    blocked = tuples(classified_df.filter("verdict = 'block'"), "host", "rule")
    assert blocked == [
        ("bad.test", "bad.test/"),
        ("farm.test", None),
        ("feeder.test", None),
    ]
    assert_native(classified_df)


def test_handles_edge_case_rows(spark, either_join):
    long_page = (3, "http://b.test/" + "x" * 500_000, "<a " * 200_000)
    pages_df = with_conflicting_columns(
        pages(
            spark,
            [
                (1, "http://a.test", ""),
                (1, "http://a.test", ""),
                (2, "", None),
                long_page,
                (None, None, None),
            ],
        ),
        "host",
        "node",
    )
    seeds_df = create_local_dataframe(
        spark,
        [("a.test", BLOCK, 1.0), (None, None, None)],
        "host string, verdict string, weight double",
    )
    classified_df = classify_urls(pages_df, [], seeds=seeds_df)
    assert tuples(classified_df, "page_id", "host", "verdict") == [
        (1, "a.test", BLOCK),
        (1, "a.test", BLOCK),
        (2, "", ALLOW),
        (3, "b.test", ALLOW),
        (None, "", ALLOW),
    ]
    assert all(
        row[name] == "mine"
        for row in rows(classified_df)
        for name in [*CONFLICTING_COLUMNS, "node"]
    )
    assert jobs.classify_pages(pages(spark, [])).count() == 0
