"""Read raw match archives from CSV files."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    col,
    collect_set,
    concat_ws,
    element_at,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from turnstile.cleaning.screening import TEXT_COLUMN_PARSERS, cast_raw_columns
from turnstile.functions.measures import flag
from turnstile.operators.keyed import join_lookup
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import CSV_DIALECT
from turnstile.sources.tables import SCHEMAS

# Columns outside the schema are allowed, as long as a file's total column count is below this limit.
MAX_COLUMNS = 48
CELL_COLUMNS = tuple(f"cell{index}" for index in range(MAX_COLUMNS))
IDENTIFIER_COLUMNS = ("match_id", "home_team", "away_team")
REQUIRED_COLUMNS = ("row_id", *IDENTIFIER_COLUMNS)
HEADER_TRIM_CHARS = " \N{ZERO WIDTH NO-BREAK SPACE}"


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV files into the `matches_raw` schema, mapping columns by each file's own header.

    Missing columns and unparseable values become null without dropping the row. Multiline CSV is not
    splittable, so each file's task only tokenizes it; the cells are materialized and later steps run on
    splits of that table. If no values contain line breaks, `multi_line=False` splits the input files too.
    """
    options = CSV_DIALECT | {
        "header": False,
        "multiLine": multi_line,
        "mode": "PERMISSIVE",
    }
    cells_df = (
        spark.read.schema(", ".join(f"{name} string" for name in CELL_COLUMNS))
        .options(**options)
        .csv(path)
    )
    # Only number the lines in a file's first split, which contains the header.
    line_id = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    ).alias("line")
    lines = materialize(
        cells_df.select(
            "_metadata.file_path", line_id, _header_candidate(), *CELL_COLUMNS
        ),
        "csv-cells",
    )
    headers = _extract_headers(lines)

    schema = StructType.fromDDL(SCHEMAS["matches_raw"])
    positions = headers.select(
        "file_path",
        "header",
        *(array_position("names", n).alias(n) for n in schema.names),
    )
    used_positions = positions.agg(
        *(collect_set(name).alias(name) for name in schema.names)
    ).first()
    columns = [
        _cell_at(field.name, used_positions[field.name])
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return (
        join_lookup(lines, positions, "file_path", "inner")
        .filter("line IS DISTINCT FROM header")
        .select(*columns)
    )


def fill_null_identifiers(raw_df: DataFrame) -> DataFrame:
    """Restore empty strings in IDs and club names. They are never null, but CSV cannot distinguish the two."""
    return raw_df.fillna("", IDENTIFIER_COLUMNS)


def cast_and_count_unreadable(raw_df: DataFrame) -> DataFrame:
    """Cast the text columns and count non-empty values that fail to parse in `unreadable_fields`."""
    typed_df = cast_raw_columns(
        raw_df.withColumn("_text", struct(*TEXT_COLUMN_PARSERS))
    )
    parse_failures = [
        flag((col(f"_text.{name}") != "") & col(name).isNull())
        for name in TEXT_COLUMN_PARSERS
    ]
    return typed_df.withColumn("unreadable_fields", sum(parse_failures)).drop("_text")


def _header_candidate() -> Column:
    """Return a line's cells if it contains every required column name, otherwise null."""
    name_checks = [
        concat_ws(",", *CELL_COLUMNS).contains(name) for name in REQUIRED_COLUMNS
    ]
    return when(reduce(operator.and_, name_checks), array(*CELL_COLUMNS)).alias(
        "possible_header"
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header` line ID and column `names`. Raise if its first line is not a valid header."""
    # Grouping by the mostly null header candidate shuffles about two rows per file and avoids a sort.
    candidates = lines.groupBy("file_path", "possible_header").agg(
        F.min("line").alias("line")
    )
    names = transform(
        min_by("possible_header", "line"),
        lambda name: btrim(name, lit(HEADER_TRIM_CHARS)),
    )
    first_lines = candidates.groupBy("file_path").agg(
        F.min("line").alias("header"), names.alias("names")
    )
    headers = materialize(first_lines, "csv-headers")
    missing_required = col("names").isNull() | (
        size(array_except(lit(list(REQUIRED_COLUMNS)), "names")) > 0
    )
    if invalid := headers.filter(
        missing_required | element_at("names", -1).isNotNull()
    ).first():
        raise ValueError(
            f"{invalid.file_path} needs a header of under {MAX_COLUMNS} names, with row_id and {IDENTIFIER_COLUMNS}."
        )
    return headers


def _cell_at(position_col: str, used_positions: Sequence[int]) -> Column:
    """Return the cell at the 1-based index in `position_col`, or null for 0. Only `used_positions` are read."""
    min_position, *other_positions = sorted(used_positions) or [0]
    cell = col(CELL_COLUMNS[min_position - 1]) if min_position else lit(None)
    for position in other_positions:
        cell = when(
            col(position_col) == position, col(CELL_COLUMNS[position - 1])
        ).otherwise(cell)
    return cell
