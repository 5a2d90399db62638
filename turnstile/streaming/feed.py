"""Maintain the latest version of each game and weekly data quality metrics for the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from turnstile.cleaning.screening import MIN_PLAUSIBLE_ATTENDANCE
from turnstile.collection.games import (
    FINISHED,
    GAME_VERSION_COLUMNS,
    kickoff_utc,
    get_latest_games,
)
from turnstile.functions.times import utc_week_start
from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.scratch import materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.streaming.batches import process_available_batches

GAMES_SCHEMA = """
    match_id string, feed_seq bigint, last_updated_utc timestamp, season int, match_date date, home_team string,
    away_team string, home_goals int, away_goals int, attendance int, is_playoff int
"""
QUALITY_SCHEMA = """
    week_start date, deliveries bigint, finished bigint, missing_attendance bigint, low_attendance bigint,
    missing_venue bigint, bad_kickoff bigint
"""


def upsert_games(
    feed: DataFrame, feed_teams: DataFrame, clubs: DataFrame, output: OutputFolder
) -> KeyedTable:
    """Upsert feed records into the games table. Versions are merged on read, so batches never need to read it."""
    games = KeyedTable(
        output.spark,
        output.path("games"),
        GAMES_SCHEMA,
        ["match_id"],
        GAME_VERSION_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        games.upsert(get_latest_games(batch_df, feed_teams, clubs), batch_id)

    process_available_batches(feed, output.path("checkpoints/games"), process_batch)
    return games


def weekly_quality(feed: DataFrame) -> DataFrame:
    """Count deliveries and data quality issues by vendor update week. Accepts streaming or batch input.

    There is no watermark because late rows must always be counted. The cost is one deduplication
    key in state per delivery, distributed across all partitions.
    """
    is_finished = col("game_status") == FINISHED
    checks = {
        "finished": is_finished,
        "missing_attendance": is_finished & col("attendance").isNull(),
        "low_attendance": is_finished & (col("attendance") < MIN_PLAUSIBLE_ATTENDANCE),
        "missing_venue": col("stadium_id").isNull(),
        "bad_kickoff": kickoff_utc().isNull(),
    }
    return (
        feed.filter("last_updated_utc IS NOT NULL")
        .withColumns(checks | {"week_start": utc_week_start(col("last_updated_utc"))})
        .select("feed_seq", "week_start", *checks)
        .dropDuplicates(["feed_seq"])
        .groupBy("week_start")
        .agg(
            count("*").alias("deliveries"),
            *(count_if(name).alias(name) for name in checks),
        )
    )


def update_weekly_quality(feed: DataFrame, output: OutputFolder) -> KeyedTable:
    """Update the weekly data quality table. Each batch upserts only the weeks it changed."""
    quality_table = KeyedTable(
        output.spark, output.path("feed_quality"), QUALITY_SCHEMA, ["week_start"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State advances only if the batch is evaluated, so materialize it even if it was committed before a restart.
        with materialized(batch_df, "weeks") as updated_df:
            quality_table.upsert(updated_df, batch_id)

    process_available_batches(
        weekly_quality(feed),
        output.path("checkpoints/feed_quality"),
        process_batch,
        mode="update",
    )
    return quality_table
