"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value_col: str, group: str, order: str, band: Column
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over the preceding rows of the group.

    `band` must be non-decreasing in `order`. Each window partition then holds either the rows of one band
    or one row per band of a group.
    """
    scanned = _scan(df, F.sum, value_col, group, order, band)
    prefix_sum = coalesce("_in_band", lit(0)) + coalesce("_in_bands_before", lit(0))
    return scanned.select(*df.columns, prefix_sum.alias(output_col))


def with_running_max(
    df: DataFrame, output_col: str, value_col: str, group: str, order: str, band: Column
) -> DataFrame:
    """Add the inclusive running maximum of `value_col` per group. See `with_exclusive_prefix_sum` for `band`."""
    scanned = _scan(df, F.max, value_col, group, order, band)
    return scanned.select(
        *df.columns,
        greatest(value_col, "_in_band", "_in_bands_before").alias(output_col),
    )


def _scan(
    df: DataFrame,
    agg_func: Callable,
    value_col: str,
    group: str,
    order: str,
    band: Column,
) -> DataFrame:
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    banded = df.withColumn("_band", band)
    band_aggs = banded.groupBy(group, "_band").agg(agg_func(value_col).alias(value_col))
    prior_bands_agg = (
        agg_func(value_col)
        .over(preceding_rows.partitionBy(group).orderBy("_band"))
        .alias("_in_bands_before")
    )
    in_band_agg = agg_func(value_col).over(
        preceding_rows.partitionBy(group, "_band").orderBy(order)
    )
    return banded.withColumn("_in_band", in_band_agg).join(
        band_aggs.select(group, "_band", prior_bands_agg), [group, "_band"]
    )
