"""Per-key deduplication and aggregation, and lookup joins onto large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from turnstile.sources.scratch import materialize

# Size of the key hash bitmap in 64-bit words, independent of the table size.
BITMAP_WORDS = 1 << 19


def get_latest_records(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions are treated as oldest.

    This uses an aggregation, so keys with many versions are reduced map-side before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*version_columns)).alias("_row")
    )
    return latest_df.select(
        *(name if name in key else f"_row.{name}" for name in rows.columns)
    )


def get_mode_per_key(
    rows: DataFrame, key: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Return the most frequent non-null value of a column per key, breaking ties by the smallest value.

    `weight` names a column of counts if the input is pre-aggregated.
    """
    frequency = F.sum(weight) if weight else F.count("*")
    counts_df = (
        rows.filter(col(column).isNotNull())
        .groupBy(*key, column)
        .agg(frequency.alias("_frequency"))
    )
    return counts_df.groupBy(*key).agg(
        F.min(struct(-col("_frequency"), column))[column].alias(column)
    )


def get_top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first `count` rows per key in the given order, ranked from 1.

    Spark applies the limit within each input partition before the shuffle, so a hot key contributes
    at most `count` rows per partition.
    """
    ranked_df = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked_df.filter(col(rank_column) <= count)


def split_unique_and_duplicates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized DataFrame into rows with unique keys and candidate duplicates, without shuffling either.

    Only key hashes are shuffled. Each duplicate hash sets a bit in a bounded-size bitmap, which is broadcast.
    The candidates include every row with a duplicate key, plus a few false positives from bit collisions.
    """
    duplicate_hashes_df = (
        rows.groupBy(xxhash64(*key).alias("_hash")).count().filter("count > 1")
    )
    return _split_by_bitmap(rows, key, duplicate_hashes_df)


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join on all columns of the materialized `keys_df`. Join key types must match on both sides.

    A bounded-size bitmap filters out most non-matching rows first, so the exact join shuffles few of them.
    """
    _, candidates_df = _split_by_bitmap(
        rows, keys_df.columns, keys_df.select(xxhash64(*keys_df.columns).alias("_hash"))
    )
    return candidates_df.join(keys_df, keys_df.columns, "left_semi")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join an aggregated lookup table that grows with the data onto rows that may be skewed on the join key.

    Spark only broadcasts the lookup while it is under the broadcast threshold. Above that, adaptive
    query execution splits skewed partitions, but only if both sides read directly from a shuffle.
    An aggregate does not, so the rebalance hint adds a small shuffle on the lookup side.
    """
    return rows.join(lookup.hint("rebalance"), key, how)


def _split_by_bitmap(
    rows: DataFrame, key: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key hash is definitely absent from `hashes_df` and those where it may be present."""
    word = pmod(shiftright("_hash", 6), lit(BITMAP_WORDS))
    bit = expr("shiftleft(1L, int(_hash & 63))")
    bitmap_df = materialize(
        hashes_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits")), "bitmap"
    )
    joined_df = rows.withColumn("_hash", xxhash64(*key)).join(
        broadcast(bitmap_df), word == col("_word"), "left"
    )
    is_absent = zeroifnull("_bits").bitwiseAND(bit) == 0
    return joined_df.filter(is_absent).select(*rows.columns), joined_df.filter(
        ~is_absent
    ).select(*rows.columns)
