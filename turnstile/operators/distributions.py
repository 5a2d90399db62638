"""Exact quantiles and histograms.

Spark's `percentile` and `median` collect all of a group's values in one task. This module computes value
counts first and then cumulative counts with a `Timeline`, so no task has to hold an entire large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    get,
    least,
    lit,
    posexplode,
    shiftright,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from turnstile.functions.vectors import group_batches, assemble_vector
from turnstile.operators.timeline import ALL_ROWS, WindowSum, Timeline
from turnstile.sources.scratch import materialize

# Tolerance for floating-point error at bin edges, as a fraction of the bin width.
EDGE_TOLERANCE = 1e-9
# Groups with up to this many rows can be collected and sorted in a single task.
MAX_GATHERED_ROWS = 10_000
# Approximate number of rows per chunk when a task counts values.
COUNTED_AT_ONCE = 200_000


def value_counts(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the materialized count `n` per group, `measure` and `value`, including null values."""
    values = posexplode(assemble_vector(measures))
    counts = (
        rows.select(*by, values.alias("_index", "value"))
        .groupBy(*by, "_index", "value")
        .count()
    )
    measure = lit(list(measures))[col("_index")].alias("measure")
    return materialize(
        counts.select(*by, measure, "value", col("count").alias("n")), "value-counts"
    )


def value_counts_where(
    rows: DataFrame, measures: Sequence[str], conditions: Sequence[str]
) -> DataFrame:
    """Compute `value_counts` for each of a few SQL conditions, with the condition's index in `condition`.

    Tasks pre-aggregate each chunk by column, so Spark sums one row per distinct value instead of one per cell.
    """

    def unpack_measures(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat_values = batch["values"].flatten()
        row_offsets = np.arange(len(batch)) * len(measures)
        columns = [
            flat_values.take(row_offsets + index) for index in range(len(measures))
        ]
        return pa.record_batch([*columns, *batch.columns[1:]], [*measures, *conditions])

    def compute_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.Table.from_batches,
            group_batches(map(unpack_measures, batches), COUNTED_AT_ONCE),
        ):
            for condition_index, mask in enumerate(chunk.columns[len(measures) :]):
                for index, column in enumerate(chunk.columns[: len(measures)]):
                    value, n = column.filter(mask).value_counts().flatten()
                    group_keys = {
                        "condition": pa.repeat(condition_index, len(n)),
                        "_index": pa.repeat(index, len(n)),
                    }
                    yield pa.record_batch({**group_keys, "value": value, "n": n})

    flags = [
        expr(condition).alias(f"met{index}")
        for index, condition in enumerate(conditions)
    ]
    filtered_df = rows.filter(" OR ".join(f"({condition})" for condition in conditions))
    schema = "condition long, _index long, value double, n long"
    counts = filtered_df.select(
        assemble_vector(measures).alias("values"), *flags
    ).mapInArrow(compute_partial_counts, schema)
    totals_df = counts.groupBy("condition", "_index", "value").agg(
        F.sum("n").alias("n")
    )
    measure = lit(list(measures))[col("_index")].alias("measure")
    return materialize(
        totals_df.select("condition", measure, "value", "n"), "value-counts"
    )


def compute_quantiles(
    counts: DataFrame, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null count `n` and the quantiles per group and measure from `value_counts` output.

    The quantile at level p is at position p * (n - 1) of the sorted values, with linear interpolation.
    """
    group_keys = [*by, "measure"]
    cumulative_df = _with_cumulative_counts(counts, group_keys)

    def build_quantile_expr(level: float) -> Column:
        position = (col("total") - 1) * level
        count_below = zeroifnull("below")
        lower = F.max(when(count_below <= floor(position), col("value")))
        upper = F.max(when(count_below <= ceil(position), col("value")))
        return lower + (upper - lower) * F.max(position - floor(position))

    quantile_exprs = [
        build_quantile_expr(level).alias(name) for name, level in levels.items()
    ]
    return cumulative_df.groupBy(*group_keys).agg(
        F.sum("n").alias("n"), *quantile_exprs
    )


def compute_bin_edges(
    counts: DataFrame, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the inclusive upper edges of equal-frequency bins per group and measure from `value_counts` output.

    The edges are the values at `bins` evenly spaced ranks, including the minimum and excluding the maximum.
    """
    ranks_per_bin = (col("total") - 1) / (bins - 1)
    previous_rank = zeroifnull("below") - 1
    last_rank = zeroifnull("below") + col("n") - 1
    is_edge = floor(try_divide(last_rank, ranks_per_bin)) > floor(
        try_divide(previous_rank, ranks_per_bin)
    )
    edges_df = _with_cumulative_counts(counts, [*by, "measure"]).filter(
        is_edge & (last_rank < col("total") - 1)
    )
    return edges_df.select(*by, "measure", "value")


def compute_medians(
    rows: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `median` per group and `measure`, omitting all-null measures."""
    return compute_quantiles(
        value_counts(rows, measures, by), {"median": 0.5}, by
    ).drop("n")


def compute_median_columns(
    rows: DataFrame, measures: Sequence[str], by: str
) -> DataFrame:
    """Compute exact medians of a materialized DataFrame, with one row per group and one column per measure.

    Counting values explodes each row by measure, which only pays off for large groups. Small groups shuffle whole rows once.
    """
    hot_keys_df = materialize(
        rows.groupBy(by).count().filter(col("count") > MAX_GATHERED_ROWS).select(by),
        "large-groups",
    )
    sorted_arrays = [
        sort_array(collect_list(col(name).cast("double"))).alias(name)
        for name in measures
    ]
    arrays_df = (
        rows.join(broadcast(hot_keys_df), by, "left_anti")
        .repartition(by)
        .groupBy(by)
        .agg(*sorted_arrays)
    )
    small_medians_df = arrays_df.select(
        by, *(_array_median(col(name)).alias(name) for name in measures)
    )
    if hot_keys_df.isEmpty():
        return small_medians_df
    large_medians_df = compute_medians(
        rows.join(broadcast(hot_keys_df), by, "left_semi"), measures, [by]
    )
    return small_medians_df.unionByName(
        large_medians_df.groupBy(by).pivot("measure", list(measures)).max("median")
    )


def compute_histogram(
    rows: DataFrame, column: str, bins: int, weight: str | None = None
) -> DataFrame:
    """Compute an equal-width histogram of a non-null column in a materialized DataFrame, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are equal,
    the range is padded by 0.5 on each side. `weight` names a column of counts.
    """
    min_value = F.min(column)
    max_value = F.max(column)
    margin = when(min_value == max_value, 0.5).otherwise(0.0)
    low, high = rows.agg(min_value - margin, max_value + margin).first()
    low, span = lit(low).cast("double"), lit(high).cast("double") - lit(low).cast(
        "double"
    )

    bin_index = least(
        floor((col(column) - low) * bins / span + EDGE_TOLERANCE), lit(bins - 1)
    )
    binned_df = rows.select(
        bin_index.alias("id"), (col(weight) if weight else lit(1)).alias("n")
    )
    all_bins_df = rows.sparkSession.range(
        0 if high is None else bins, numPartitions=1
    ).withColumn("n", lit(0))
    totals_df = (
        binned_df.unionByName(all_bins_df).groupBy("id").agg(F.sum("n").alias("n"))
    )
    return totals_df.select(
        col("id").cast("int").alias("bin_index"),
        (low + span * col("id") / bins).alias("lower_edge"),
        (low + span * (col("id") + 1) / bins).alias("upper_edge"),
        "n",
    ).orderBy("bin_index")


def _array_median(sorted_values: Column) -> Column:
    lower, upper = (
        get(sorted_values, shiftright(array_size(sorted_values) - offset, 1))
        for offset in (1, 0)
    )
    return lower + (upper - lower) * 0.5


def _with_cumulative_counts(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    counts = counts.filter(col("value").isNotNull())
    return Timeline(counts, group, ["value"]).with_sums(
        counts, {"below": WindowSum("n"), "total": WindowSum("n", ALL_ROWS)}
    )
