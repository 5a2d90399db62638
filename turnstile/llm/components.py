"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from turnstile.operators.keyed import join_lookup
from turnstile.sources.scratch import materialize, materialized


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each `node` and its `root`, the smallest node in its component.

    Root nodes get no row of their own. Every edge points from a node to a smaller parent. In each
    iteration, a node's edge to its smallest parent is redirected to that parent's smallest parent
    (pointer jumping), and its other edges are reattached to its smallest parent, until every component
    is a star. Long chains shrink geometrically, the edge count never grows, and no node's adjacency
    list is ever collected in one place.
    """
    src, dst = (col(name) for name in edges_df.columns)
    links_df = edges_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    )
    with ExitStack() as stack:
        while True:
            with stack.pop_all():
                links_df = stack.enter_context(
                    materialized(_contract_edges(links_df), "links")
                )
            if links_df.filter("moved").isEmpty():
                return materialize(
                    links_df.select("node", col("parent").alias("root")), "components"
                )


def _contract_edges(links_df: DataFrame) -> DataFrame:
    min_parent_df = links_df.groupBy("node").agg(F.min("parent").alias("lowest"))
    joined_df = join_lookup(
        join_lookup(links_df, min_parent_df, "node"),
        min_parent_df.toDF("parent", "grandparent"),
        "parent",
    )
    is_min_parent = col("parent") == col("lowest")
    src = when(is_min_parent, col("node")).otherwise(col("lowest"))
    dst = coalesce("grandparent", "parent")
    return (
        joined_df.filter(src != dst)
        .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .agg(bool_or(~is_min_parent | col("grandparent").isNotNull()).alias("moved"))
    )
