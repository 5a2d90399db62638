"""Input DataFrames shared by most plans.

Each is computed from the input tables in a directory. If those are missing but the directory holds
an upstream job's outputs, the outputs are read instead, which allows jobs to be chained.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from turnstile.cleaning import screening
from turnstile.cleaning.clean_table import (
    CLEAN_COLUMNS,
    CLEAN_INPUT_COLUMNS,
    CLEAN_SCHEMA,
    build_clean_table,
    build_feature_table,
)
from turnstile.cleaning.weather import WEATHER_INPUT_COLUMNS, with_weather
from turnstile.collection.market import market_table
from turnstile.session import repartition_small_scan
from turnstile.sources import files
from turnstile.sources.match_csv import fill_null_identifiers
from turnstile.sources.scratch import COMPACT_CODEC, materialize
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table, read_tables, table_path

# Job outputs that downstream jobs can use as input.
STADIUM_MARKET = "stadium_market"
COLLECTED_MATCHES = "collected_matches"
TYPED_MATCHES = "typed_matches"
CLEAN_MATCHES = "clean_matches"
FEATURE_TABLE = "feature_table"


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `matches_raw`, falling back to the CSV ingestion output and then the collection job's output."""
    if _has_output_without_input(spark, data_dir, "matches_raw", TYPED_MATCHES):
        return fill_null_identifiers(
            OutputFolder(spark, data_dir).read_table(TYPED_MATCHES)
        )
    if _has_output_without_input(spark, data_dir, "matches_raw", COLLECTED_MATCHES):
        return OutputFolder(spark, data_dir).read_table(COLLECTED_MATCHES)
    return read_table(spark, data_dir, "matches_raw")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw matches that pass the data quality rules, for plans that read them only once."""
    return screening.kept_matches(raw_matches(spark, data_dir))


def materialize_matches(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize the given columns of `matches` so that repeated reads do not rerun the quality rules."""
    return materialize(matches(spark, data_dir).selectExpr(*columns), "matches")


def matches_with_weather(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the given columns of `matches` plus home team, date and weather, with missing readings imputed."""
    return with_weather(
        materialize_matches(spark, data_dir, *WEATHER_INPUT_COLUMNS, *columns)
    )


def materialize_clean_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the valid matches with the columns needed to build the clean table."""
    valid_df = screening.get_valid_wide_matches(
        raw_matches(spark, data_dir)
    ).selectExpr(*CLEAN_INPUT_COLUMNS)
    return materialize(valid_df, "matches", codec=COMPACT_CODEC)


def clean(
    spark: SparkSession, data_dir: str, kept: DataFrame | None = None
) -> DataFrame:
    """Build the clean table from the raw matches, or from a `materialize_clean_inputs` result passed as `kept`."""
    kept = materialize_clean_inputs(spark, data_dir) if kept is None else kept
    return build_clean_table(kept, read_table(spark, data_dir, "rivalries"))


def load_clean_matches(
    spark: SparkSession, data_dir: str, without: Sequence[str] = ()
) -> DataFrame:
    """Materialize the clean table, or fall back to the cleaning job's output. Columns in `without` are dropped."""
    if _has_output_without_input(spark, data_dir, "matches_raw", CLEAN_MATCHES):
        clean_df = OutputFolder(spark, data_dir).read_table(CLEAN_MATCHES, CLEAN_SCHEMA)
        return clean_df.selectExpr(*CLEAN_COLUMNS).drop(*without)
    return materialize(
        clean(spark, data_dir).drop(*without), "clean", codec=COMPACT_CODEC
    )


def stored_features(
    spark: SparkSession,
    data_dir: str,
    without: Sequence[str] = (),
    kept: DataFrame | None = None,
) -> DataFrame:
    """Materialize the feature table, or fall back to the cleaning job's output. Columns in `without` are dropped."""
    if _has_output_without_input(spark, data_dir, "matches_raw", FEATURE_TABLE):
        return OutputFolder(spark, data_dir).read_table(FEATURE_TABLE).drop(*without)
    return materialize(
        build_feature_table(clean(spark, data_dir, kept)).drop(*without),
        "features",
        codec=COMPACT_CODEC,
    )


def market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market table from clubs, stadium pages and census responses, or fall back to the collection job's output."""
    if _has_output_without_input(spark, data_dir, "clubs", STADIUM_MARKET):
        return OutputFolder(spark, data_dir).read_table(STADIUM_MARKET)
    clubs, pages, census = read_tables(
        spark, data_dir, "clubs", "stadium_pages", "census_responses"
    )
    return market_table(clubs, repartition_small_scan(pages), census)


def _has_output_without_input(
    spark: SparkSession, folder: str, table: str, output: str
) -> bool:
    return not files.exists(spark, table_path(folder, table)) and files.is_complete(
        spark, f"{folder}/{output}"
    )
