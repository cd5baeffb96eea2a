"""Classify web pages using URL rules and the host link graph. No Python runs on executors.

Trust propagates along links from trusted hosts, as a personalised PageRank (Gyöngyi et al., 2004). Distrust propagates
backwards from blocked hosts, so a host is penalised for outbound links to them, but not for inbound links from them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from gangway.llm.frames import join_lookup, workspace
from gangway.storage import checkpointed

ALLOW, BLOCK = "allow", "block"

DAMPING = 0.85
MAX_STEPS = 20
# For scale: a seed's initial score is 0.15, and each of ten hosts linking to a blocked seed receives 0.013.
MIN_DISTRUST = 0.01

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def classify_pages(
    pages: DataFrame, rules: Sequence[Rule], min_distrust: float = MIN_DISTRUST
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to pages with a ``url`` and ``html``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the page is
    blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust. The rules also define the seeds:
    a host is blocked if they block most of its pages, and trusted if they allow more of its pages than they block.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph, and is allowed. Null
    HTML yields no links. Duplicate pages each count towards seed selection, but add no extra edges.
    """
    host = _lower_case(regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, 1))
    path = regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, 2)
    parsed_pages = pages.withColumns({"host": host, "path": path})
    rule = _longest_matching_rule(rules)
    labeled_pages = parsed_pages.withColumns(
        {"rule": rule["rule"], "verdict": rule["verdict"]}
    )

    pages_with_host = labeled_pages.filter(col("host") != "")
    n_allowed, n_blocked = (
        count_if(col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    host_verdict = when(2 * n_blocked > count("*"), BLOCK).when(
        n_allowed > n_blocked, ALLOW
    )
    seeds = (
        pages_with_host.groupBy("host")
        .agg(host_verdict.alias("verdict"))
        .filter(col("verdict").isNotNull())
    )

    def build_output_columns(scores: Column) -> dict[str, Column]:
        trust, distrust = (
            coalesce(scores[name], lit(0.0)) for name in ("trust", "distrust")
        )
        link_verdict = when(
            (distrust >= min_distrust) & (distrust > trust), BLOCK
        ).otherwise(ALLOW)
        return {
            "verdict": coalesce("verdict", link_verdict),
            "trust": trust,
            "distrust": distrust,
        }

    return join_lookup(
        labeled_pages,
        col("host"),
        propagate_trust(extract_host_links(pages_with_host), seeds),
        build_output_columns,
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from each page's ``host`` (``source``) to other hosts in its ``html`` (``target``)."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = pages.select(col("host").alias("source"), explode(targets).alias("target"))
    return (
        links.withColumn("target", _lower_case(col("target")))
        .filter("source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds, which each have a ``verdict``.

    Each seed starts at ``1 - damping`` regardless of graph size, so thresholds are comparable across graphs. In each
    iteration, a host distributes ``damping`` times the amount it last received evenly across its links. Its final score
    is the sum of all amounts received.
    """
    forward_edges = links.select(
        lit(ALLOW).alias("verdict"),
        col("source").alias("host"),
        col("target").alias("next"),
    )
    reverse_edges = links.select(
        lit(BLOCK).alias("verdict"),
        col("target").alias("host"),
        col("source").alias("next"),
    )
    node_keys = ["verdict", "host"]
    with workspace(links.sparkSession) as materialize:
        edges = materialize(forward_edges.unionByName(reverse_edges))
        degrees = materialize(edges.groupBy(*node_keys).agg(count("*").alias("degree")))
        deltas = [
            materialize(
                seeds.select(*node_keys)
                .distinct()
                .withColumn("amount", lit(1 - damping))
            )
        ]
        while len(deltas) <= max_steps and not deltas[-1].isEmpty():
            contribution = damping * col("amount") / col("degree")
            contributions = materialize(
                deltas[-1]
                .join(degrees, node_keys)
                .select(*node_keys, contribution.alias("amount"))
            )
            incoming = edges.join(contributions, node_keys).groupBy(
                "verdict", col("next").alias("host")
            )
            deltas.append(materialize(incoming.agg(F.sum("amount").alias("amount"))))

        scores = [
            F.sum(when(col("verdict") == verdict, col("amount")).otherwise(0.0)).alias(
                name
            )
            for name, verdict in (("trust", ALLOW), ("distrust", BLOCK))
        ]
        return checkpointed(
            reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*scores)
        )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches(rule: Rule) -> Column:
        return concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)

    candidates = [
        when(
            matches(rule),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _lower_case(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
