"""Helpers for small, bounded results: single-row aggregates, label counts and per-feature summaries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Per-season and per-split results are assumed to be small. A job fails if it exceeds this many groups.
MAX_GROUPS = 10_000


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery that can be used in any other DataFrame."""
    return df.agg(agg_expr.alias("_overall")).scalar()


def join_single_row_results(
    base_df: DataFrame, *single_row_dfs: DataFrame
) -> DataFrame:
    """Append the columns of single-row DataFrames to `base_df`. An empty DataFrame contributes nulls."""
    aliases = [f"_part{index}" for index in range(len(single_row_dfs))]
    subqueries = [
        df.select(struct("*")).scalar().alias(alias)
        for df, alias in zip(single_row_dfs, aliases)
    ]
    return base_df.select("*", *subqueries).select(
        *base_df.columns, *(f"{alias}.*" for alias in aliases)
    )


def count_by_label(df: DataFrame, column: str) -> dict[str, int]:
    """Return the row count for each value of a low-cardinality column."""
    return dict(sorted(df.groupBy(column).count().collect()))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect rows to the driver, raising an error rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return rows


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
