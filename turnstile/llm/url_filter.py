"""Filter URLs using rules and trust and distrust scores propagated over the host link graph.

Trust is a personalised PageRank from trusted seeds, so it propagates to the hosts they link to.
Distrust is the same computation from blocked seeds over reversed edges, penalising hosts that link to them.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

from turnstile.operators.keyed import join_lookup
from turnstile.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
ITERATIONS_PER_CHECKPOINT = 5
# Identifies a host within one of the two PageRank runs, which are distinguished by their seeds' verdict.
PROPAGATION_KEY = ["verdict", "host"]

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?(?:https?:)?//([^/?#\s"'<>]+)"""
)
# Matches a hostname mentioned in plain text, such as a credit line.
MENTIONED_HOST_PATTERN = r"[\s>(]((?:[\w-]{1,63}+\.){1,16}[A-Za-z]{2,63}+)(?![\w@-])"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    max_distrust_share: float = 0.5,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return each page's `page_id`, `host`, `path`, `rule`, `verdict`, and its host's `trust` and `distrust`.

    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked
    when distrust exceeds `max_distrust_share` of its host's combined score. A host's seed weights
    are the fractions of its pages that the rules allow or block. Lists too large for rules can be
    passed as `seeds`, with the columns `host` and `verdict`.

    Only `page_id`, `url` and `html` are read, and every row gets a verdict. A null URL, or one
    without "://", has an empty host and path and is allowed. Hosts unreachable from any seed are also allowed.
    """
    host, path = (
        coalesce(regexp_extract("url", URL_PARTS_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path"), "html"
    )
    pages_with_rule = parsed_pages.withColumn("rule", _longest_matching_rule(rules))
    edges = materialize(build_host_edges(parsed_pages), "host-edges")

    uncrawled_hosts = edges.select(col("target").alias("host")).subtract(
        parsed_pages.select("host").distinct()
    )
    root_pages = uncrawled_hosts.withColumn("path", lit("/")).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    verdicts = (
        pages_with_rule.select("host", "rule.verdict")
        .union(root_pages.select("host", "rule.verdict"))
        .filter("host != ''")
    )
    seed_weights = (
        _normalize_seed_weights(verdicts)
        if seeds is None
        else _normalize_seed_weights(verdicts).union(_normalize_seed_weights(seeds))
    )
    scores = propagate_trust(edges, seed_weights, damping, steps)

    trust, distrust = (coalesce(name, lit(0.0)) for name in ("trust", "distrust"))
    link_verdict = when(
        distrust > max_distrust_share * (trust + distrust), BLOCK
    ).otherwise(ALLOW)
    return pages_with_rule.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", link_verdict).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build edges from `source` to `target` host, where `weight` counts the source pages that reference the target.

    A reference is a link to any host or a plain-text mention of a crawled host.
    """
    linked_hosts, mentioned_hosts = (
        transform(regexp_extract_all("html", lit(pattern)), _ascii_lower)
        for pattern in (LINKED_HOST_PATTERN, MENTIONED_HOST_PATTERN)
    )
    references = pages.filter("host != ''").select(
        col("host").alias("source"),
        linked_hosts.alias("links"),
        mentioned_hosts.alias("names"),
    )
    targets = concat(
        _tag_targets("links", True), _tag_targets(array_except("names", "links"), False)
    )
    edge_counts = (
        references.select("source", inline(targets))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("references"), count_if("is_link").alias("links"))
    )
    crawled_hosts = pages.select(
        col("host").alias("target"), lit(True).alias("crawled")
    ).distinct()
    weight = (
        when(col("crawled"), col("references")).otherwise(col("links")).alias("weight")
    )
    return (
        join_lookup(edge_counts, crawled_hosts, "target")
        .select("source", "target", weight)
        .filter("weight > 0")
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return `host`, `trust` and `distrust` after `steps` power iterations from `seeds` (`host`, `verdict`, `weight`).

    Both PageRank runs share each join. Each score is normalized to sum to 1, which redistributes the mass of
    dangling nodes to the seeds. Contributions to high-degree hosts are partially aggregated before the shuffle.
    """
    forward_edges = edges.select(
        lit(ALLOW).alias("verdict"), col("source").alias("host"), "target", "weight"
    )
    transitions = forward_edges.union(
        edges.select(lit(BLOCK), "target", "source", "weight")
    )
    out_weights = transitions.groupBy(*PROPAGATION_KEY).agg(
        F.sum("weight").alias("outflow")
    )
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    transitions = materialize(
        join_lookup(transitions, out_weights, PROPAGATION_KEY).select(
            *PROPAGATION_KEY, "target", damped_weight
        ),
        "arcs",
    )

    scores = seed_scores = materialize(
        seeds.select("verdict", "host", col("weight").alias("score")), "seeds"
    )
    for step in range(1, steps + 1):
        contributions = join_lookup(
            transitions, scores, PROPAGATION_KEY, "inner"
        ).select("verdict", "target", col("score") * col("share"))
        scores = (
            seed_scores.union(contributions)
            .groupBy(*PROPAGATION_KEY)
            .agg(F.sum("score").alias("score"))
        )
        if step % ITERATIONS_PER_CHECKPOINT == 0 or step == steps:
            scores = materialize(scores, "host-scores")

    totals = dict(scores.groupBy("verdict").sum("score").collect())
    trust, distrust = (
        F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0))
        / totals.get(verdict, 1.0)
        for verdict in (ALLOW, BLOCK)
    )
    return materialize(
        scores.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust")),
        "hosts",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tag_targets(hosts: Column | str, is_link: bool) -> Column:
    link_flag = lit(is_link).alias("is_link")
    return transform(
        array_distinct(hosts), lambda host: struct(host.alias("target"), link_flag)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    rule_exprs = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        is_match = dotted_host.endswith(f".{host}") & col("path").startswith(path)
        rule_exprs.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*rule_exprs, lit(None).cast("struct<name string, verdict string>"))


def _normalize_seed_weights(verdicts: DataFrame) -> DataFrame:
    fractions = [
        avg(col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    return (
        verdicts.groupBy("host")
        .agg(*fractions)
        .unpivot("host", [ALLOW, BLOCK], "verdict", "weight")
        .filter("weight > 0")
    )
