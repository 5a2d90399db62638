"""Suffix array and longest common prefix (LCP) construction using only DataFrame functions.

The input has one row per position: its `doc`, its offset `at` in the document, its `symbol`, and the
`start` and `stop` of its sequence. A document may contain several sequences, and a suffix ends at the
end of its sequence. A symbol is a struct whose first field, `high`, is a uniformly distributed bigint.

A suffix's `rank` is the number of smaller suffixes, so equal suffixes share a rank and a resolved rank
never changes. Ranks are computed from counts of distinct keys, range-partitioned into bands, so the
occurrences of a heavily repeated symbol or sequence never have to be gathered in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from turnstile.llm.scans import with_running_max, with_exclusive_prefix_sum
from turnstile.operators.keyed import join_lookup
from turnstile.sources.scratch import materialize


def suffix_position() -> Column:
    """Return a suffix's start position as a struct that sorts in corpus order."""
    return struct("doc", "at")


class SuffixArray:
    """Suffix array over a DataFrame of positions.

    `suffixes` contains every position with its `rank`. `entries` has one row per distinct suffix: its
    `rank`, `length`, number of `copies`, `first` position, and `lcp`, the length of its common prefix with
    the previous entry. Both retain the `carried` columns, which must be identical for equal suffixes.
    """

    def __init__(self, positions: DataFrame, carried: Sequence[str] = ()) -> None:
        self._positions = materialize(positions, "positions")
        self._carried = carried
        num_positions, max_length = self._positions.agg(
            count("*"), F.max(col("stop") - col("start"))
        ).first()
        self._band_bits = max(1, math.isqrt(num_positions).bit_length())
        self.suffixes = self._sort_by_doubling(max_length or 0)
        group_keys = [
            "rank",
            "parted_at",
            (col("stop") - col("at")).alias("length"),
            *carried,
        ]
        distinct_suffixes = self.suffixes.groupBy(*group_keys).agg(
            count("*").alias("copies"), F.min(suffix_position()).alias("first")
        )
        self.entries = materialize(
            self._with_lcp(materialize(distinct_suffixes, "suffixes")), "suffix-array"
        )

    def intervals(self, depths: Column) -> DataFrame:
        """For each entry and each `depth` in `depths`, return the `occurrences` and `earliest` position of that prefix.

        Entries that share a prefix of length `depth` are adjacent, and their LCP interval starts where `lcp`
        drops below `depth`. If one entry requests a depth, all entries sharing that prefix must request it too.
        """
        prefixes = self.entries.select(
            "rank",
            "first",
            "copies",
            "lcp",
            *self._carried,
            explode(depths).alias("depth"),
        )
        prefixes = prefixes.withColumn(
            "opens", when(col("lcp") < col("depth"), col("rank"))
        )
        band = shiftright("rank", self._band_bits)
        prefixes = materialize(
            with_running_max(prefixes, "opening", "opens", "depth", "rank", band),
            "intervals",
        )
        interval_aggs = F.min("first").alias("earliest"), F.sum("copies").alias(
            "occurrences"
        )
        joined = join_lookup(
            prefixes,
            prefixes.groupBy("depth", "opening").agg(*interval_aggs),
            ["depth", "opening"],
        )
        return joined.select(
            "rank", "first", "depth", "earliest", "occurrences", *self._carried
        )

    def _sort_by_doubling(self, max_length: int) -> DataFrame:
        """Rank suffixes by prefix doubling: the ranks at `at` and `at + depth` order the first `2 * depth` symbols."""
        df = self._positions.withColumnRenamed("symbol", "key").withColumns(
            {"rank": lit(0), "parted_at": lit(1)}
        )
        band = shiftright("key.high", 64 - self._band_bits)
        depth = 1
        finished_dfs = []
        while True:
            lead_rank = lead("rank", depth, -1).over(
                Window.partitionBy("doc", "start").orderBy("at")
            )
            df = materialize(
                _refine_ranks(df, band, depth).withColumn("key", lead_rank), "ranks"
            )
            if depth >= max_length:
                return reduce(DataFrame.unionByName, finished_dfs, df).drop("key")
            is_sorted = col("stop") - col("start") < depth
            finished_dfs.append(df.filter(is_sorted))
            df = df.filter(~is_sorted)
            band = shiftright("key", self._band_bits)
            depth = 2 * depth

    def _with_lcp(self, entries: DataFrame) -> DataFrame:
        """Add `lcp`. Adjacent entries that diverge at some depth share at least half of it, so only the rest is compared.

        Pairs of adjacent entries at consecutive positions in both documents end at the same mismatch, so
        only the last pair of such a chain is compared and the cost of a long repeat is linear in its length.
        """
        previous_entries = entries.selectExpr(
            "rank + copies AS rank", "first AS other", "length AS room"
        )
        pairs = (
            entries.filter("parted_at > 2")
            .join(previous_entries, "rank")
            .select(
                "rank",
                "first.*",
                col("other.doc").alias("other_doc"),
                (col("other.at") - col("first.at")).alias("shift"),
                shiftright("parted_at", 1).alias("least"),
                least(col("parted_at") - 1, "length", "room").alias("most"),
            )
        )
        diagonal_keys = ["doc", "other_doc", "shift"]
        diagonal_window = Window.partitionBy(*diagonal_keys).orderBy("at")
        is_last = ~lead("at").over(diagonal_window).eqNullSafe(col("at") + 1)
        pairs = pairs.withColumns(
            {
                "chain": col("at") - row_number().over(diagonal_window),
                "is_last": is_last,
            }
        )
        pairs = materialize(pairs, "neighbours")

        probe_limit = col("at") + col("most")
        probes = pairs.filter("is_last").withColumn(
            "probe", explode(sequence(col("at") + col("least"), probe_limit))
        )
        symbols = self._positions.select("doc", "at", "symbol")
        match_ends = (
            probes.withColumn("other_probe", col("probe") + col("shift"))
            .join(symbols.toDF("doc", "probe", "symbol"), ["doc", "probe"], "left")
            .join(
                symbols.toDF("other_doc", "other_probe", "other_symbol"),
                ["other_doc", "other_probe"],
                "left",
            )
            .filter(
                (col("probe") == probe_limit) | (col("symbol") != col("other_symbol"))
            )
            .groupBy(*diagonal_keys, "chain")
            .agg(F.min("probe").alias("end"))
        )
        pair_lcps = pairs.join(match_ends, [*diagonal_keys, "chain"]).select(
            "rank", (col("end") - col("at")).alias("lcp")
        )
        lcp = coalesce("lcp", col("parted_at") - 1)
        return (
            entries.join(pair_lcps, "rank", "left")
            .withColumn("lcp", lcp)
            .drop("parted_at")
        )


def _refine_ranks(df: DataFrame, band: Column, depth: int) -> DataFrame:
    """Break rank ties by `key`, recording in `parted_at` the depth at which a suffix diverged from its predecessors."""
    key_counts = df.groupBy("rank", "key").count()
    rank_offsets = (
        with_exclusive_prefix_sum(key_counts, "smaller", "count", "rank", "key", band)
        .filter("smaller > 0")
        .drop("count")
    )
    updates = {
        "rank": col("rank") + coalesce("smaller", lit(0)),
        "parted_at": when(col("smaller").isNull(), col("parted_at")).otherwise(depth),
    }
    return (
        df.join(rank_offsets, ["rank", "key"], "left")
        .withColumns(updates)
        .drop("key", "smaller")
    )
