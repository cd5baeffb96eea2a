"""Tests for URL rules and trust/distrust propagation over the host link graph. All hosts and pages are synthetic."""

import random

import numpy as np
import pytest

from gangway.llm.jobs import URL_RULES
from gangway.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    extract_host_links,
    classify_pages,
    propagate_trust,
)
from gangway.runtime import create_small_dataframe
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

PAGE_SCHEMA = "url string, html string"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://A.Example.NET/en/X?q=/de/",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/#/en/", "net", "/", "net/", BLOCK),
        ("http://bare.net", "bare.net", "", None, ALLOW),
        ("http://planet/?to=http://example.com/de/", "planet", "/", None, ALLOW),
        ("http://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", ALLOW),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", BLOCK),
        ("example.com/de/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    pages_df = add_conflicting_columns(
        create_small_dataframe(spark, [(row[0], None) for row in expected], PAGE_SCHEMA)
    )
    classified_df = classify_pages(
        pages_df.selectExpr("*", "1 AS host", "2 AS verdict"), URL_RULES
    )
    assert to_sorted_tuples(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == to_sorted_tuples(expected)


def test_extracts_only_links_to_external_hosts(spark):
    html = """<a href="HTTP://B.test/x"><A class='k' HREF = '//c.test?q'><a href=https://d.test><a href="http://b.test">
        <a href="/local"><a href="http://a.test/own"><img src="http://e.test"><a data-href="http://f.test">"""
    rows = [("a.test", html + "<a " * 30_000), ("b.test", None), ("c.test", "")]
    links_df = extract_host_links(
        create_small_dataframe(spark, rows, "host string, html string")
    )
    assert to_sorted_tuples(links_df.collect()) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
        ("a.test", "d.test"),
    ]


def test_propagation_matches_matrix_powers(spark):
    rng = random.Random(0)
    edges = {(rng.randrange(20), rng.choice([0, rng.randrange(25)])) for _ in range(70)}
    adjacency = np.zeros((25, 25))
    adjacency[tuple(zip(*edges))] = 1

    def compute_scores(matrix, seeds):
        transition_matrix = (
            0.85 * matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        )
        return sum(
            0.15
            * np.isin(np.arange(25), seeds)
            @ np.linalg.matrix_power(transition_matrix, power)
            for power in range(5)
        )

    links_df = create_small_dataframe(
        spark, [(str(a), str(b)) for a, b in edges], "source string, target string"
    )
    seeds_df = create_small_dataframe(
        spark,
        [("1", ALLOW), ("2", ALLOW), ("2", ALLOW), ("0", BLOCK)],
        "host string, verdict string",
    )
    actual = np.zeros((25, 2))
    for row in propagate_trust(links_df, seeds_df, max_steps=4).collect():
        actual[int(row.host)] = row.trust, row.distrust
    assert actual == pytest.approx(
        np.column_stack(
            [compute_scores(adjacency, [1, 2]), compute_scores(adjacency.T, [0])]
        )
    )


def test_hosts_without_matching_rule_are_classified_by_links(spark):
    links = {"spam": ["victim"], "farm": ["spam"], "feeder": ["farm"]}
    links |= {"good": ["critic"], "critic": ["spam"], "victim": []}
    rows = [
        (
            f"http://{host}.test/",
            "".join(f'<a href="//{target}.test">' for target in links[host]),
        )
        for host in links
    ]
    rules = [Rule(BLOCK, "spam.test", "/"), Rule(ALLOW, "good.test", "/")]
    classified_df = classify_pages(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), rules
    )
    assert {row.host for row in classified_df.collect() if row.verdict == BLOCK} == {
        "spam.test",
        "farm.test",
        "feeder.test",
    }


def test_empty_pages_or_rules(spark):
    assert (
        classify_pages(
            create_small_dataframe(spark, [], PAGE_SCHEMA), URL_RULES
        ).collect()
        == []
    )
    assert (
        classify_pages(
            create_small_dataframe(spark, [("http://a.test/", "")], PAGE_SCHEMA), []
        )
        .first()
        .verdict
        == ALLOW
    )
