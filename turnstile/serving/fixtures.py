"""Forecasts for scheduled games, based on date, venue and both teams' match history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, try_divide, zeroifnull

from turnstile.cleaning import encoding, features, history, weather
from turnstile.cleaning.clean_table import CLEAN_INPUT_COLUMNS, build_feature_table
from turnstile.cleaning.history import WindowFeature
from turnstile.functions.measures import flag
from turnstile.modeling.intervals import Forecaster
from turnstile.modeling.selection import impute_nulls
from turnstile.operators.keyed import join_lookup
from turnstile.operators.timeline import PRECEDING_ROWS, WindowSum, Timeline, last
from turnstile.sources.scratch import materialize

FIXTURE_INFO_COLUMNS = (
    "match_id",
    "match_date",
    "home_team",
    "away_team",
    "stadium_name",
    "stadium_capacity",
    "avg_ticket_price_usd",
    "temperature_max",
    "is_rivalry",
    "home_team_form",
    "away_team_quality",
    "away_team_draw",
    "is_alternate_venue",
)


def build_fixture_features(
    fixtures: DataFrame, played_df: DataFrame, rivalries: DataFrame
) -> DataFrame:
    """Build each typed fixture's feature row, plus `stadium_name`, as if only it were appended to `played_df`.

    Expects `fixtures` and `played_df` to be materialized. Fixtures are excluded from each other's
    history, and their weather is treated as missing.
    """
    null_weather = dict.fromkeys(
        ["temperature_max", "precipitation_sum", "windspeed_max"],
        lit(None).cast("double"),
    )
    scheduled_df = fixtures.select(*CLEAN_INPUT_COLUMNS).withColumns(null_weather)
    history_df = history.add(
        played_df, history.home_matches(played_df), history.ATTENDANCE_RATIO
    )
    combined_df = history_df.selectExpr(
        *CLEAN_INPUT_COLUMNS, "crowd_ratio", "1 AS is_played"
    ).unionByName(scheduled_df, allowMissingColumns=True)
    combined_df = materialize(combined_df, "played-and-scheduled")
    for build_timeline, team_column, feature in (
        (history.home_matches, "home_team", history.FORM),
        (history.home_matches, "home_team", history.REST_DAYS),
        (history.away_matches, "away_team", history.AWAY_QUALITY),
        (history.visits, "away_team", history.AWAY_DRAW),
    ):
        scheduled_df = scheduled_df.join(
            _lookup_history_feature(combined_df, build_timeline, team_column, feature),
            "match_id",
        )

    team_codes = encoding.build_home_team_codes(played_df)
    season_starts = features.season_starts(played_df)
    features_df = (
        join_lookup(
            _with_venue_flag(scheduled_df, played_df),
            weather.compute_home_team_climates(played_df).join(team_codes, "home_team"),
            "home_team",
        )
        .transform(weather.fill, weather.league_climate(played_df))
        .transform(join_lookup, encoding.to_away_team_codes(team_codes), "away_team")
        .fillna(encoding.UNKNOWN_TEAM_CODE, ["home_team_enc", "away_team_enc"])
        .transform(features.with_rivalry, rivalries)
        .transform(features.with_season_progress, season_starts)
        .withColumn(
            "days_since_season_start", greatest("days_since_season_start", lit(0))
        )
        .transform(features.with_calendar)
        .transform(features.with_economics)
        .transform(features.with_goals)
        .transform(features.with_stage)
        .transform(features.with_market_tier)
    )
    return build_feature_table(features_df, "stadium_name")


def forecast(features_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Score the output of `build_fixture_features`.

    Returns each fixture's predicted attendance, prediction interval, gate revenue and capacity utilization.
    """
    fill_values = {
        name: value
        for name, value in forecaster.fill_values.items()
        if name not in FIXTURE_INFO_COLUMNS
    }
    return forecaster.serve(impute_nulls(features_df, fill_values)).select(
        *FIXTURE_INFO_COLUMNS,
        "prediction",
        "lower_bound",
        "upper_bound",
        (col("prediction") * col("avg_ticket_price_usd")).alias("estimated_revenue"),
        zeroifnull(try_divide(col("prediction") * 100, "stadium_capacity")).alias(
            "capacity_pct"
        ),
    )


def _lookup_history_feature(
    combined_df: DataFrame,
    build_timeline: Callable[[DataFrame], Timeline],
    team_column: str,
    feature: WindowFeature,
) -> DataFrame:
    """Compute a point-in-time feature for each fixture from the window sums as of the last match played before it."""
    [partition_columns] = {spec.within for spec in feature.sums.values()}
    match_counter = {"_matches": WindowSum("is_played", within=partition_columns)}
    preceding_sums = {
        name: (
            spec
            if spec.frame == PRECEDING_ROWS
            else spec._replace(frame=last(-spec.frame[0] - 1))
        )
        for name, spec in (feature.sums | match_counter).items()
        if spec.frame != last(1)
    }
    inclusive_sum_exprs = [
        f"{f'zeroifnull({name}) + ' if name in preceding_sums else ''}zeroifnull({spec.value}) AS {name}"
        for name, spec in (feature.sums | match_counter).items()
    ]
    played_df = combined_df.filter("is_played = 1")
    post_match_sums = (
        build_timeline(played_df)
        .with_sums(played_df, preceding_sums)
        .selectExpr(team_column, *partition_columns, *inclusive_sum_exprs)
    )
    scheduled_df = (
        build_timeline(combined_df)
        .with_sums(combined_df, match_counter)
        .filter("is_played IS NULL")
    )
    feature_exprs = [f"{sql} AS {name}" for name, sql in feature.columns.items()]
    return scheduled_df.join(
        post_match_sums, [team_column, *partition_columns, "_matches"], "left"
    ).selectExpr("match_id", *feature_exprs)


def _with_venue_flag(fixtures: DataFrame, played_df: DataFrame) -> DataFrame:
    """Add `is_alternate_venue`, counting the fixture itself when finding the home team's most-used venue that season."""
    team_season_keys = ["home_team", "season"]
    venue_counts = (
        played_df.dropna(subset="stadium_name")
        .groupBy(*team_season_keys, "stadium_name")
        .count()
    )
    primary_venues = venue_counts.groupBy(*team_season_keys).agg(
        F.min(struct(-col("count"), "stadium_name")).alias("leading")
    )
    joined_df = join_lookup(
        join_lookup(fixtures, venue_counts, [*team_season_keys, "stadium_name"]),
        primary_venues,
        team_season_keys,
    )
    is_alternate = col("leading") < struct(-zeroifnull("count") - 1, "stadium_name")
    return joined_df.withColumn(
        "is_alternate_venue", flag(col("stadium_name").isNotNull() & is_alternate)
    )
