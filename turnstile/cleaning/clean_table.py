"""Build the clean match table with all features, and the numeric feature table for model training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from turnstile.cleaning import encoding, features, history, weather
from turnstile.session import run_concurrently
from turnstile.sources.scratch import COMPACT_CODEC, materialize

CLEAN_INPUT_COLUMNS = (
    "match_id",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "attendance",
    "matchweek",
    "is_playoff",
    "stadium_name",
    "stadium_capacity",
    "metro_population",
    "avg_ticket_price_usd",
    "conference",
    "temperature_max",
    "precipitation_sum",
    "windspeed_max",
)

CLEAN_SCHEMA = """
    match_id string, season int, match_date date, home_team string, away_team string, home_goals int,
    away_goals int, attendance double, attendance_pct double, estimated_revenue double, matchweek int,
    is_playoff int, is_capacity_restricted int, is_rivalry int, is_weekend int, day_of_week int, month int,
    days_since_season_start int, season_stage string, home_team_form double, away_team_quality double,
    days_since_last_home_match double, temperature_max double, precipitation_sum double, windspeed_max double,
    is_rainy int, is_extreme_heat int, is_cold int, stadium_name string, stadium_capacity int,
    metro_population bigint, avg_ticket_price_usd double, conference string, market_size_tier string,
    goal_diff int, home_team_enc int, away_team_enc int, away_team_draw double, is_alternate_venue int
"""
CLEAN_COLUMNS = tuple(field.split()[0] for field in CLEAN_SCHEMA.split(","))
NULLABLE_COLUMNS = ("matchweek", "conference", "stadium_name")

ID_COLUMNS = ("match_id", "match_date", "home_team", "away_team")
LABEL_COLUMN = "attendance"
# Only known after the match is played, so using them as features would cause target leakage.
POST_MATCH_COLUMNS = ("attendance_pct", "estimated_revenue", "goal_diff")

FEATURE_TABLE_COLUMNS = (
    "match_id",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "attendance",
    "attendance_pct",
    "estimated_revenue",
    "matchweek",
    "day_of_week",
    "month",
    "is_weekend",
    "days_since_season_start",
    "temperature_max",
    "precipitation_sum",
    "windspeed_max",
    "is_rainy",
    "is_extreme_heat",
    "is_cold",
    "is_rivalry",
    "is_playoff",
    "is_capacity_restricted",
    "home_team_form",
    "away_team_quality",
    "days_since_last_home_match",
    "stadium_capacity",
    "metro_population",
    "avg_ticket_price_usd",
    "home_team_enc",
    "away_team_enc",
    "away_team_draw",
    "is_alternate_venue",
    "goal_diff",
    *(
        name
        for attribute in encoding.CATEGORY_LEVELS
        for name in encoding.get_indicator_names(attribute)
    ),
)
CANDIDATE_FEATURES = tuple(
    name
    for name in FEATURE_TABLE_COLUMNS
    if name not in (*ID_COLUMNS, LABEL_COLUMN, *POST_MATCH_COLUMNS)
)


class InvalidCleanTableError(ValueError):
    """Raised when the clean table violates a constraint that downstream consumers rely on."""


def build_clean_table(
    matches: DataFrame, rivalries: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Impute missing values in materialized, screened matches and add all features.

    Lookups are aggregated from column-pruned scans of `matches`. Full rows are shuffled once by home team
    and once by away team, and each side's windows and lookup joins reuse that shuffle. Passing the
    `row_count` of `matches` saves one scan per side.
    """
    lookup_builders = (
        _build_home_team_lookup,
        weather.league_climate,
        features.season_starts,
    )
    timeline_builders = tuple(
        partial(build, row_count=row_count)
        for build in (history.home_matches, history.visiting_days)
    )
    home_team_lookup, league_climate, season_starts, home_timeline, away_timeline = (
        run_concurrently(
            matches.sparkSession,
            *(partial(build, matches) for build in lookup_builders + timeline_builders),
        )
    )
    home_features_df = history.add(
        matches,
        home_timeline,
        history.FORM,
        history.ATTENDANCE_RATIO,
        history.REST_DAYS,
    )
    home_features_df = features.with_alternate_venue(
        weather.fill(
            home_timeline.join(home_features_df, home_team_lookup), league_climate
        )
    )
    if away_timeline.is_cut:
        # Materialize, or each type of context row for the split away-team partitions would recompute the home-team shuffle.
        required_cols = [
            name
            for name in home_features_df.columns
            if name in (*CLEAN_COLUMNS, "crowd_ratio")
        ]
        home_features_df = materialize(
            home_features_df.select(*required_cols), "hosted", codec=COMPACT_CODEC
        )

    return (
        history.add(
            home_features_df,
            away_timeline,
            history.AWAY_DRAW,
            history.AWAY_QUALITY,
            source=home_features_df,
        )
        .transform(away_timeline.join, encoding.to_away_team_codes(home_team_lookup))
        .transform(away_timeline.join, features.group_rivals_by_away_team(rivalries))
        .transform(features.with_rival_host_flag)
        .fillna({"away_team_enc": encoding.UNKNOWN_TEAM_CODE})
        .transform(features.with_season_progress, season_starts)
        .transform(features.with_row_features)
        .transform(features.with_goals)
        .selectExpr(*CLEAN_COLUMNS)
    )


def build_feature_table(clean_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the clean table's IDs, targets and numeric features, with categorical columns one-hot encoded."""
    return with_indicators(clean_df).selectExpr(*FEATURE_TABLE_COLUMNS, *extra_cols)


def with_indicators(clean_df: DataFrame) -> DataFrame:
    """Add the feature table's one-hot indicator columns for each categorical attribute."""
    indicators = {}
    for attribute in encoding.CATEGORY_LEVELS:
        indicators |= encoding.build_indicator_columns(attribute, col(attribute))
    return clean_df.withColumns(indicators)


def validate_clean_table(clean_df: DataFrame) -> None:
    """Raise `InvalidCleanTableError` if match IDs are duplicated or a non-nullable column contains null or NaN.

    A valid table is scanned once. An invalid one is rescanned to build the error message.
    """
    missing_predicates = {
        name: f"{name} IS NULL{f' OR isnan({name})' if data_type == 'double' else ''}"
        for name, data_type in clean_df.dtypes
        if name not in NULLABLE_COLUMNS
    }
    # Rows with missing values get weight 2, so a single sum per ID detects both duplicates and missing values.
    weight = expr(f"if({' OR '.join(missing_predicates.values())}, 2, 1)")
    if (
        not clean_df.groupBy("match_id")
        .agg(F.sum(weight).alias("weight"))
        .filter("weight > 1")
        .count()
    ):
        return

    missing_counts_df = clean_df.selectExpr(
        *(
            f"count_if({predicate}) AS {name}"
            for name, predicate in missing_predicates.items()
        )
    )
    duplicate_ids_df = clean_df.groupBy("match_id").count().filter("count > 1")
    missing_counts, duplicate_id_count = run_concurrently(
        clean_df.sparkSession, missing_counts_df.first, duplicate_ids_df.count
    )
    errors = [
        f"{count} gaps in {name}"
        for name, count in missing_counts.asDict().items()
        if count
    ]
    if duplicate_id_count:
        errors.append(f"{duplicate_id_count} repeated match ids")
    raise InvalidCleanTableError("; ".join(errors))


def _build_home_team_lookup(matches: DataFrame) -> DataFrame:
    """Materialize a lookup table with each home team's climate, primary venues and team code."""
    team_attributes = weather.compute_home_team_climates(matches).join(
        features.compute_primary_venues(matches), "home_team", "left"
    )
    return encoding.with_home_team_codes(team_attributes)
