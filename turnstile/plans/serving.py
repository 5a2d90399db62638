"""The forecast job and standalone plans for the lookup tables it uses."""

from __future__ import annotations

import datetime
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from turnstile.cleaning import encoding, features, history, screening
from turnstile.collection import games
from turnstile.plans import collection, inputs, training
from turnstile.serving import fixtures, lookups, model_store, profiles, scenarios
from turnstile.serving.lookups import Lookups
from turnstile.session import run_concurrently
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table

FIXTURE_FORECASTS = "fixture_forecasts"


def forecast_scenarios(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run the forecast job: score every what-if request with the models saved in `model_dir`."""
    return load_scenario_predictor(spark, data_dir, model_dir)(
        read_table(spark, data_dir, "forecast_requests")
    )


def forecast_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    today: datetime.date | None = None,
) -> DataFrame:
    """Write predicted attendance, its 80% interval and gate revenue for each game scheduled on or after `today`."""

    def load_history_and_models() -> tuple[DataFrame, OutputFolder]:
        valid_df = inputs.materialize_clean_inputs(spark, data_dir)
        return valid_df, _resolve_model_store(spark, data_dir, model_dir, valid_df)

    collect_matches = partial(collection.collect_matches, spark, data_dir)
    (played_df, store), collected_df = run_concurrently(
        spark, load_history_and_models, collect_matches
    )
    is_upcoming = (col("game_status") == games.SCHEDULED) & (
        col("match_date") >= (today or datetime.date.today())
    )
    upcoming_df = games.get_latest_collected_games(
        collected_df, read_table(spark, data_dir, "game_feed")
    ).filter(is_upcoming)
    scheduled_df = materialize(
        screening.cast_raw_columns(
            upcoming_df.join(played_df, "match_id", "left_anti")
        ),
        "fixtures",
    )
    features_df = fixtures.build_fixture_features(
        scheduled_df, played_df, read_table(spark, data_dir, "rivalries")
    )
    forecasts = fixtures.forecast(features_df, model_store.load_forecaster(store))
    return OutputFolder(spark, output_dir).write_table(FIXTURE_FORECASTS, forecasts)


def load_scenario_predictor(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Callable[[DataFrame], DataFrame]:
    """Load the saved models and lookups, and return a function that scores requests.

    Without a `model_dir`, models are first fitted on the archive and saved to a scratch folder.
    """
    store = _resolve_model_store(spark, data_dir, model_dir)
    return partial(
        scenarios.answer,
        forecaster=model_store.load_forecaster(store),
        lookups=Lookups.load(store),
        rivalries=read_table(spark, data_dir, "rivalries"),
        clubs=read_table(spark, data_dir, "clubs"),
    )


def scenario_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input in long format, with one row per valid request and feature."""
    lookup_tables = Lookups.build(
        inputs.stored_features(spark, data_dir), OutputFolder(spark)
    )
    validated_df = scenarios.validate_requests(
        read_table(spark, data_dir, "forecast_requests")
    )
    features_df = scenarios.build_model_input(
        validated_df, lookup_tables, read_table(spark, data_dir, "rivalries")
    )
    return features_df.drop("home_team").unpivot(
        "request_id", None, "feature", "feature_value"
    )


def team_feature_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each home team's default feature values as JSON and return them in long format."""
    output = OutputFolder(spark, output_dir)
    lookups.write_host_defaults(
        profiles.latest_season_matches(inputs.stored_features(spark, data_dir)), output
    )
    defaults = lookups.read_host_defaults(output).select("home_team", "defaults.*")
    return defaults.unpivot("home_team", None, "feature", "default_value")


def away_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each away team's median quality, latest away attendance draw and team code."""
    columns = [
        "match_id",
        "season",
        "match_date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "attendance",
    ]
    matches = inputs.materialize_matches(spark, data_dir, *columns)
    away_timeline = history.away_matches(matches)
    away_matches = (
        history.with_away_draw(matches)
        .transform(history.add, away_timeline, history.AWAY_QUALITY)
        .transform(
            away_timeline.join,
            encoding.to_away_team_codes(encoding.build_home_team_codes(matches)),
        )
        .fillna({"away_team_enc": encoding.UNKNOWN_TEAM_CODE})
    )
    return profiles.visitor_profiles(
        materialize(away_matches.select(*profiles.VISIT_COLUMNS), "visits")
    )


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical matchweek and days since season start for each month and match type."""
    matches = inputs.materialize_matches(
        spark, data_dir, "season", "match_date", "matchweek", "is_playoff"
    )
    matches_with_calendar = features.with_calendar(
        features.with_season_progress(matches, features.season_starts(matches))
    )
    return profiles.month_profiles(matches_with_calendar)


def _resolve_model_store(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    kept: DataFrame | None = None,
) -> OutputFolder:
    store = OutputFolder(spark, model_dir)
    if model_dir is None:
        training.deploy(inputs.stored_features(spark, data_dir, kept=kept), store)
    return store
