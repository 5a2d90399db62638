"""The cleaning job, its audits, and standalone queries for each feature group."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from turnstile.cleaning import (
    audits,
    dictionary,
    encoding,
    features,
    history,
    screening,
)
from turnstile.cleaning.clean_table import (
    CLEAN_COLUMNS,
    CLEAN_INPUT_COLUMNS,
    build_clean_table,
    build_feature_table,
    validate_clean_table,
)
from turnstile.operators.keyed import join_lookup
from turnstile.operators.summaries import count_by_label
from turnstile.plans import inputs
from turnstile.plans.inputs import CLEAN_MATCHES, FEATURE_TABLE
from turnstile.session import run_concurrently
from turnstile.sources.scratch import COMPACT_CODEC, materialize, materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
DATA_DICTIONARY_FILE = "data_dictionary.md"


def clean_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaning job: write the quarantine, clean and feature tables and the data dictionary."""
    raw_df = inputs.raw_matches(spark, data_dir)
    rivalries = read_table(spark, data_dir, "rivalries")
    return write_clean_outputs(raw_df, rivalries, OutputFolder(spark, output_dir))


def write_clean_outputs(
    raw_df: DataFrame, rivalries: DataFrame, output: OutputFolder
) -> DataFrame:
    """Clean raw match rows and return the written table. Outputs are overwritten only if validation passes."""
    materialized_compact = partial(materialized, codec=COMPACT_CODEC)
    with materialized_compact(
        screening.screen(raw_df).selectExpr(*CLEAN_INPUT_COLUMNS, "outcome", "raw"),
        "screened",
    ) as screened_df:
        valid_count = _log_outcome_counts(screened_df)
        enriched_df = build_clean_table(
            screening.kept(screened_df), rivalries, valid_count
        )
        with materialized_compact(
            enriched_df.drop(*features.ROW_FEATURES), "clean"
        ) as base_df:
            clean_df = features.with_row_features(base_df).selectExpr(*CLEAN_COLUMNS)
            validate_clean_table(clean_df)
            written_df, *_ = run_concurrently(
                output.spark,
                lambda: output.write_table(
                    CLEAN_MATCHES,
                    clean_df,
                    partition_by="season",
                    codec=COMPACT_CODEC,
                    row_count=valid_count,
                ),
                lambda: _write_features_and_dictionary(clean_df, output),
                lambda: _write_quarantine(screened_df, output),
            )
    return written_df


def screen_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label each raw row with its data quality outcome and write rejected rows to the quarantine table."""
    columns = ["row_id", "match_id", "season", "match_date", "attendance", "outcome"]
    screened_df = screening.screen(inputs.raw_matches(spark, data_dir))
    screened_df = materialize(screened_df.select(*columns, "raw"), "screened")
    _write_quarantine(screened_df, OutputFolder(spark, output_dir))
    _log_outcome_counts(screened_df)
    return screened_df.select(*columns)


def quarantined_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows with their original values and rejection reason so they can be corrected."""
    return screening.quarantine(screening.screen(inputs.raw_matches(spark, data_dir)))


def export_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the numeric feature table used for model training."""
    features_df = build_feature_table(inputs.clean(spark, data_dir))
    return OutputFolder(spark, output_dir).write_table(
        FEATURE_TABLE, features_df, codec=COMPACT_CODEC
    )


def data_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the data dictionary for the clean table and write it as Markdown."""
    return _write_dictionary(
        inputs.clean(spark, data_dir), OutputFolder(spark, output_dir)
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by season and screening outcome."""
    return audits.count_outcomes_by_season(
        screening.screen(inputs.raw_matches(spark, data_dir))
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each numeric input column and report its median for imputation."""
    return audits.profile_missing_values(inputs.matches(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar and season progress features for each match."""
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "season", "match_date"
    )
    return features.with_calendar(
        features.with_season_progress(matches, features.season_starts(matches))
    ).select(
        "match_id",
        "day_of_week",
        "month",
        "is_weekend",
        "days_since_season_start",
        "is_capacity_restricted",
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's weather, with missing values imputed, and its rain, heat and cold flags."""
    reading_columns = ["temperature_max", "precipitation_sum", "windspeed_max"]
    flag_columns = ["is_imputed", "is_rainy", "is_extreme_heat", "is_cold"]
    return inputs.matches_with_weather(spark, data_dir, "match_id").select(
        "match_id", *reading_columns, *flag_columns
    )


def match_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity utilization, estimated ticket revenue and goal difference for each match."""
    economics_columns = [
        "stadium_capacity",
        "attendance_pct",
        "avg_ticket_price_usd",
        "estimated_revenue",
    ]
    matches = features.with_goals(
        features.with_economics(inputs.matches(spark, data_dir))
    )
    return matches.select(
        "match_id", *economics_columns, "home_goals", "away_goals", "goal_diff"
    )


def fixture_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rivalry flag, season stage and market tier for each match."""
    matches = features.with_rivalry(
        inputs.matches(spark, data_dir), read_table(spark, data_dir, "rivalries")
    )
    matches = features.with_market_tier(features.with_stage(matches))
    return matches.select(
        "match_id", "is_rivalry", "season_stage", "metro_population", "market_size_tier"
    )


def days_since_last_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, compute the days since the home team's previous home match in the same season."""
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "match_date", "home_team", "season"
    )
    rest_days_df = history.add(
        matches, history.home_matches(matches), history.REST_DAYS
    )
    return rest_days_df.select(
        "match_id", "home_team", "season", "days_since_last_home_match"
    )


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, compute the home team's points from its previous five home matches."""
    matches = inputs.materialize_matches(
        spark,
        data_dir,
        "match_id",
        "match_date",
        "home_team",
        "home_goals",
        "away_goals",
    )
    form_df = history.add(matches, history.home_matches(matches), history.FORM)
    return form_df.select("match_id", "home_team", "home_team_form")


def away_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, compute the away team's win rate over its earlier away matches in the same season."""
    key_columns = ["match_id", "away_team", "season"]
    matches = inputs.materialize_matches(
        spark, data_dir, *key_columns, "match_date", "home_goals", "away_goals"
    )
    return history.add(
        matches, history.away_matches(matches), history.AWAY_QUALITY
    ).select(*key_columns, "away_team_quality")


def away_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each match, compute the away team's attendance lift over its previous ten away matches."""
    matches = inputs.materialize_matches(
        spark,
        data_dir,
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        "attendance",
    )
    return history.with_away_draw(matches).select(
        "match_id", "host_prior_avg", "crowd_ratio", "away_team_draw"
    )


def alternate_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag matches not played at the home team's primary venue for the season."""
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "home_team", "season", "stadium_name"
    )
    flagged_df = features.with_alternate_venue(
        join_lookup(matches, features.compute_primary_venues(matches), "home_team")
    )
    return flagged_df.select("match_id", "usual_venue", "is_alternate_venue")


def encode_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode home and away teams using a shared, sorted list of home teams."""
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "home_team", "away_team"
    )
    return encoding.with_team_codes(matches).select(
        "match_id", "home_team_enc", "away_team_enc"
    )


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode conference, market tier and season stage, inferring the categories from the data."""
    matches = features.with_market_tier(
        features.with_stage(inputs.matches(spark, data_dir))
    )
    return encoding.one_hot_encode(
        materialize(
            matches.select("match_id", *encoding.INDICATOR_PREFIXES), "categories"
        )
    )


def _write_quarantine(screened_df: DataFrame, output: OutputFolder) -> None:
    output.write_table(QUARANTINE_TABLE, screening.quarantine(screened_df))


def _log_outcome_counts(screened_df: DataFrame) -> int:
    """Log the total, valid and per-outcome row counts, and return the valid row count."""
    counts = count_by_label(screened_df, "outcome")
    valid_count = counts.get(screening.KEPT, 0)
    log.info(
        "Kept %d of %d raw rows; by outcome: %s",
        valid_count,
        sum(counts.values()),
        counts,
    )
    return valid_count


def _write_features_and_dictionary(clean_df: DataFrame, output: OutputFolder) -> None:
    """Write the feature table and data dictionary, collecting example values during the feature table write."""
    observation = Observation()
    observed_df = clean_df.observe(observation, *dictionary.example_values(clean_df))
    output.write_table(
        FEATURE_TABLE, build_feature_table(observed_df), codec=COMPACT_CODEC
    )
    _write_dictionary(clean_df, output, observation.get)


def _write_dictionary(
    clean_df: DataFrame,
    output: OutputFolder,
    examples: Mapping[str, str | None] | None = None,
) -> DataFrame:
    dictionary_df = dictionary.describe_columns(clean_df, examples)
    output.write_text(DATA_DICTIONARY_FILE, dictionary.as_markdown(dictionary_df))
    return dictionary_df
