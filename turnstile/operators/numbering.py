"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from turnstile.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the rest.
INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Add a consecutive bigint row number, sorted by the `order` columns, which must form a unique key.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the total
    size of the preceding partitions. The sorted rows are materialized first, because Spark would
    sample different range boundaries if it recomputed the sort.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id()), "sorted"
    )
    partition_id = shiftright("_id", INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return sorted_df.withColumn(
        output_column, offset + col("_id").bitwiseAND(2**INDEX_BITS - 1)
    ).drop("_id")
