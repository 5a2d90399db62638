"""Test URL rules against SQL, and trust and distrust against closed-form PageRank. All hosts are fictional."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    assert_no_python_udfs,
    to_multiset,
    run_sql,
    with_colliding_columns,
)
from tests.support import assert_same_rows
from turnstile.llm import plans, statements
from turnstile.llm.url_filter import filter_urls, propagate_trust

PAGES_SCHEMA = "page_id long, url string, html string"


def test_trust_and_distrust_converge_to_personalized_pagerank(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 4, (12, 12)) * (rng.random((12, 12)) < 0.2)
    weights[3] = 0
    edges = [
        (f"h{source}", f"h{target}", int(weights[source, target]))
        for source, target in zip(*np.nonzero(weights))
    ]
    seeds = [("h0", "allow", 1.0), ("h1", "allow", 3.0), ("h3", "block", 0.5)]
    scores = propagate_trust(
        spark.createDataFrame(edges, ["source", "target", "weight"]),
        spark.createDataFrame(seeds, ["host", "verdict", "weight"]),
        damping=0.5,
        steps=12,
    ).collect()
    identity = np.eye(12)
    for column, adjacency, restart in (
        ("trust", weights, (identity[0] + 3 * identity[1]) / 4),
        ("distrust", weights.T, identity[3]),
    ):
        transitions = np.array(
            [row / row.sum() if row.any() else restart for row in adjacency]
        )
        actual = {row.host: row[column] for row in scores}
        expected = np.linalg.solve(identity - 0.5 * transitions.T, 0.5 * restart)
        assert [actual.get(f"h{n}", 0) for n in range(12)] == pytest.approx(
            expected, abs=1e-3
        )


def test_rules_take_precedence_over_link_scores(spark):
    long_page = "x." * 200_000 + "<a " * 10_000
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "<A HREF='//Friend.org/'>",
            "www.example.com/en/",
            "allow",
        ),
        ("http://m.example.com/en/", None, "example.com/en/", "block"),
        ("http://badexample.com/en/", "credits: named.org, notes.txt", "com/", "allow"),
        ("http://spam.net/es/x", "<a href=http://victim.org>", "net/es/", "block"),
        ("http://spam.net/ES/x", "", None, "block"),
        ("http://friend.org/", '<a href="https://second.org/x">', None, "allow"),
        ("http://second.org", long_page, None, "allow"),
        ("http://named.org?next=http://spam.net/es/", "", None, "allow"),
        ("http://victim.org/", "", None, "allow"),
        ("http://tout.org/", '<a class="x" href="http://spam.net/">', None, "block"),
        ("http://tout2.org/", "visit tout.org today", None, "block"),
        ("http://tout3.org/", '<a href="http://listed.info">', None, "block"),
        ("spam.net/es/", '<a href="http://spam.net/">', None, "allow"),
        (None, None, None, "allow"),
    ]
    rows = [(n or None, url, html) for n, (url, html, _, _) in enumerate(cases)]
    pages_df = with_colliding_columns(spark.createDataFrame(rows * 2, PAGES_SCHEMA))
    verdicts_df = filter_urls(
        pages_df,
        plans.DEFAULT_URL_RULES,
        spark.sql("SELECT 'listed.info' host, 'block' verdict"),
        steps=3,
    )
    assert_no_python_udfs(verdicts_df)
    assert to_multiset(verdicts_df, "page_id", "rule", "verdict") == {
        (n or None, *case[2:]): 2 for n, case in enumerate(cases)
    }
    by_id = {row.page_id: row for row in verdicts_df.collect()}
    assert [by_id[n][1:3] for n in (None, 7, 12)] == [
        ("www.example.com", "/en/a"),
        ("named.org", ""),
        ("", ""),
    ]
    assert (
        by_id[5].trust > by_id[6].trust > 0 and by_id[7].trust > 0 == by_id[8].distrust
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        to_multiset(
            filter_urls(spark.createDataFrame([], PAGES_SCHEMA), [], steps=1), "verdict"
        )
        == Counter()
    )


def test_plan_rule_verdicts_match_sql(spark, small_dir):
    verdicts_df = plans.page_verdicts(spark, small_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    expected = run_sql(statements.PAGE_RULES_SQL, small_dir, "pages")
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
