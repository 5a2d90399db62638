"""Subtotals: partial aggregates over one or more matches, which let multiple reports share a single scan.

For each measure in `MEASURE_COUNT_COLUMNS`, a subtotal row holds the sum and the count of non-null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from turnstile.functions.measures import flag, mean_where

MATCH_COUNT_COLUMN = "_matches"
MAX_ATTENDANCE_COLUMN = "_largest_crowd"

# Maps each measure to the column holding its non-null count.
MEASURE_COUNT_COLUMNS = {
    "attendance": "_crowds",
    "attendance_pct": "_shares",
    "estimated_revenue": "_revenues",
    "avg_ticket_price_usd": "_prices",
}


def as_subtotals(df: DataFrame, *derived_cols: Column) -> DataFrame:
    """Convert each match to a subtotal row with `derived_cols`. Existing subtotals pass through and must already have them."""
    if MATCH_COUNT_COLUMN in df.columns:
        return df
    count_cols = [
        flag(col(name).isNotNull()).alias(count_col)
        for name, count_col in MEASURE_COUNT_COLUMNS.items()
        if name in df.columns
    ]
    return df.select(
        "*",
        lit(1).alias(MATCH_COUNT_COLUMN),
        col("attendance").alias(MAX_ATTENDANCE_COLUMN),
        *count_cols,
        *derived_cols,
    )


def merge(
    subtotals: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Roll up subtotals by `group_cols`, with the given `measures` and any extra aggregates."""
    count_cols = [MEASURE_COUNT_COLUMNS[name] for name in measures]
    sum_aggs = [
        F.sum(name).alias(name) for name in (MATCH_COUNT_COLUMN, *count_cols, *measures)
    ]
    return subtotals.groupBy(*group_cols).agg(
        *sum_aggs,
        F.max(MAX_ATTENDANCE_COLUMN).alias(MAX_ATTENDANCE_COLUMN),
        *extra_aggs,
    )


def mean(measure: str) -> Column:
    """Return an aggregate for the per-match mean of a measure, computed from subtotals."""
    return try_divide(F.sum(measure), F.sum(MEASURE_COUNT_COLUMNS[measure]))


def mean_attendance_where(condition: Column) -> Column:
    """Return an aggregate for the per-match mean attendance of the subtotals that satisfy `condition`."""
    return mean_where(
        condition, "attendance", counts=MEASURE_COUNT_COLUMNS["attendance"]
    )


def count_matches_where(condition: Column) -> Column:
    """Return an aggregate for the total match count of the subtotals that satisfy `condition`."""
    return zeroifnull(F.sum(when(condition, col(MATCH_COUNT_COLUMN))))
