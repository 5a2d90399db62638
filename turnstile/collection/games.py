"""Conform the vendor's game records to the match schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when, year

from turnstile.collection.clubs import select_by_home_team
from turnstile.functions.measures import flag
from turnstile.functions.parsing import whole_number
from turnstile.functions.times import (
    is_valid_time_zone,
    to_local_date,
    parse_kickoff,
    format_to_minute,
)
from turnstile.operators.keyed import join_lookup, get_latest_records

DEFAULT_TIME_ZONE = "America/New_York"
SCHEDULED, FINISHED = "PreMatch", "FullTime"

# A game's versions are ordered by the vendor's update time, then by feed sequence number.
GAME_VERSION_COLUMNS = ("last_updated_utc", "feed_seq")


def kickoff_utc() -> Column:
    """Parse a feed row's UTC kickoff time from `date_time_utc`, falling back to the legacy `game_date` column."""
    return parse_kickoff(coalesce("date_time_utc", "game_date"))


def conform_games(
    feed: DataFrame, feed_teams: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Return one row per feed record, with team names, the home team's local date, the season and the stage.

    An evening kickoff falls on the next day in UTC, so weekday and weather need the local date.
    Redelivered records are deduplicated, while different versions of a game remain separate rows.
    """
    games_df = feed.select(
        "feed_seq",
        col("game_id").alias("match_id"),
        whole_number(col("season_name")).alias("season"),
        kickoff_utc().alias("kickoff"),
        "home_team_id",
        "away_team_id",
        col("home_score").alias("home_goals"),
        col("away_score").alias("away_goals"),
        "attendance",
        coalesce("matchday", "matchweek").alias("matchweek"),
        flag(col("knockout_game")).alias("is_playoff"),
        "stadium_id",
        "last_updated_utc",
    ).distinct()
    with_names_df = _with_team_name(
        _with_team_name(games_df, feed_teams, "away_team"), feed_teams, "home_team"
    )
    time_zones_df = select_by_home_team(clubs, "time_zone").filter(
        is_valid_time_zone(clubs.sparkSession, col("time_zone"))
    )
    match_date = to_local_date(
        col("kickoff"), coalesce("time_zone", lit(DEFAULT_TIME_ZONE))
    )
    return join_lookup(with_names_df, time_zones_df, "home_team").select(
        "feed_seq",
        "match_id",
        coalesce("season", year(match_date)).alias("season"),
        match_date.alias("match_date"),
        format_to_minute(col("kickoff")).alias("kickoff_utc"),
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        "attendance",
        "matchweek",
        "is_playoff",
        when(col("is_playoff") == 1, "Playoff")
        .otherwise("Regular Season")
        .alias("stage"),
        "stadium_id",
        "last_updated_utc",
    )


def get_latest_games(
    feed: DataFrame, feed_teams: DataFrame, clubs: DataFrame
) -> DataFrame:
    """Return the latest conformed version of each game. Values from different versions are never merged."""
    return get_latest_records(
        conform_games(feed, feed_teams, clubs), ["match_id"], GAME_VERSION_COLUMNS
    )


def get_latest_collected_games(collected_df: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the collected row for each game's latest version, with its update time, status and knockout flag."""
    versions_df = feed.select(
        "game_id", *GAME_VERSION_COLUMNS, "game_status", "knockout_game"
    )
    latest_df = (
        get_latest_records(versions_df, ["game_id"], GAME_VERSION_COLUMNS)
        .drop("game_id")
        .withColumnRenamed("feed_seq", "row_id")
    )
    return collected_df.join(latest_df, "row_id")


def _with_team_name(
    games: DataFrame, feed_teams: DataFrame, team_column: str
) -> DataFrame:
    """Resolve `<team_column>_id` to a team name, falling back to the ID if the team is unmatched or has no name."""
    team_names_df = feed_teams.selectExpr(
        f"team_id AS {team_column}_id", f"team_name AS {team_column}"
    ).distinct()
    return join_lookup(games, team_names_df, f"{team_column}_id").withColumn(
        team_column, coalesce(team_column, f"{team_column}_id")
    )
