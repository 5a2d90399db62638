"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources import files

SCHEMAS = {
    "matches_raw": """
        row_id bigint, match_id string, season string, match_date string, kickoff_utc string,
        home_team string, away_team string, home_goals int, away_goals int, attendance string,
        matchweek int, is_playoff int, knockout_game boolean, stadium_name string, stadium_capacity int,
        capacity_source string, metro_population bigint, avg_ticket_price_usd double, conference string,
        home_lat double, home_lon double, debut_season int, temperature_max string,
        precipitation_sum double, windspeed_max double, weather_source string, last_updated_utc timestamp
    """,
    "game_feed": """
        feed_seq bigint, game_id string, date_time_utc string, game_date string, home_team_id string,
        away_team_id string, home_score int, away_score int, attendance int, season_name string,
        matchday int, matchweek int, knockout_game boolean, stadium_id string, referee_id string,
        home_manager_id string, away_manager_id string, expanded_minutes int, extra_time boolean,
        home_penalties int, away_penalties int, game_status string, last_updated_utc timestamp
    """,
    "leagues": "league_id bigint, league_code string, league_name string",
    "feed_teams": "team_id string, team_name string, team_short_name string",
    "stadia": "stadium_id string, stadium_name string, capacity string, latitude string, longitude string, city string",
    "venue_reference": "venue_name string, corrected_capacity int, capacity int, latitude double, longitude double",
    "clubs": """
        team_abbreviation string, team_name string, stadium_name string, city string, state_code string,
        founding_year int, conference string, latitude double, longitude double, debut_season int,
        avg_ticket_price_usd double, time_zone string, page_title string, fallback_capacity int,
        metro_hint string, fallback_population bigint
    """,
    "stadium_pages": "fetch_id bigint, page_title string, http_status int, html string",
    "census_responses": "response_id bigint, http_status int, payload string",
    "weather_responses": """
        response_id bigint, latitude double, longitude double, http_status int, fetched_at timestamp, payload string
    """,
    "weather_cache": "shard_id bigint, payload string",
    "rivalries": "team_a string, team_b string",
    "forecast_requests": """
        request_id bigint, home_team string, away_team string, match_month int, day_of_week int,
        is_playoff int, temp_f double, requested_at timestamp
    """,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Missing columns are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an optional input table, treating missing or corrupt files as empty."""
    path = table_path(data_dir, name)
    paths = [path] if files.exists(spark, path) else []
    return (
        spark.read.schema(SCHEMAS[name])
        .option("ignoreCorruptFiles", True)
        .parquet(*paths)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming file source requires a directory or a glob; the braces turn a single file path into a glob.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
