"""Incrementally maintain each home team's current form as results and corrections arrive.

Each team's row stores its last five home games, so new results are merged without reading its history.
The history is read only when a correction retracts one of those five and the window must be recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, inline, struct, when

from turnstile.cleaning.history import FORM_WINDOW_MATCHES, HOME_POINTS_SQL
from turnstile.collection.games import FINISHED, GAME_VERSION_COLUMNS, kickoff_utc
from turnstile.functions.times import utc_to_instant
from turnstile.operators.keyed import get_latest_records, get_top_n_per_key
from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.scratch import materialized
from turnstile.sources.sinks import OutputFolder
from turnstile.streaming.batches import process_available_batches

HOME_TEAM_KEY = "home_team_id"
RESULT_COLUMNS = ["kickoff", "game_id", "points"]

# The kickoff is null unless the game has been played.
RESULTS_SCHEMA = """
    game_id string, feed_seq bigint, last_updated_utc timestamp, home_team_id string, kickoff timestamp, points int
"""
PLAYED_SCHEMA = (
    "home_team_id string, kickoff timestamp, game_id string, points int, n bigint"
)
FORM_SCHEMA = """
    home_team_id string, games_played bigint, last_kickoff timestamp, current_form int,
    last_games array<struct<kickoff: timestamp, game_id: string, points: int>>
"""


class TeamForm:
    """Maintain the `hosts` form table, with one row per team that has played a home game."""

    def __init__(self, output: OutputFolder) -> None:
        make_table = partial(KeyedTable, output.spark)
        path = output.path
        self.hosts = make_table(
            path("team_form"),
            FORM_SCHEMA,
            [HOME_TEAM_KEY],
            live="games_played > 0",
            bucket_by=[HOME_TEAM_KEY],
        )
        self._results = make_table(
            path("state/results"), RESULTS_SCHEMA, ["game_id"], bucket_by=["game_id"]
        )
        self._played = make_table(
            path("state/played"),
            PLAYED_SCHEMA,
            [HOME_TEAM_KEY, "game_id"],
            live="n = 1",
            bucket_by=[HOME_TEAM_KEY],
        )
        self._checkpoint = path("checkpoints/team_form")

    def catch_up(self, feed_df: DataFrame) -> None:
        """Process all feed rows available since the last checkpoint."""
        process_available_batches(feed_df, self._checkpoint, self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Retries are idempotent, even if only some tables were committed."""
        with materialized(
            self._version_changes(batch_df, batch_id), "result-changes"
        ) as changes_df:
            played_changes_df = changes_df.filter("kickoff IS NOT NULL")
            self._results.upsert(changes_df.filter("n = 1"), batch_id)
            self._played.upsert(
                get_latest_records(played_changes_df, self._played.key, ["n"]), batch_id
            )
            self.hosts.upsert(
                self._updated_hosts(played_changes_df, batch_id), batch_id
            )

    def _version_changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a changelog of new latest game versions (`n` = 1) and the versions they supersede (`n` = -1)."""
        played_at = when(col("game_status") == FINISHED, utc_to_instant(kickoff_utc()))
        results_df = batch_df.withColumnsRenamed(
            {"home_score": "home_goals", "away_score": "away_goals"}
        )
        incoming_df = results_df.withColumns(
            {"kickoff": played_at, "points": expr(HOME_POINTS_SQL)}
        )
        existing_df = self._results.read(
            as_of=batch_id - 1, matching=batch_df.select("game_id")
        )
        latest_df = get_latest_records(
            incoming_df.select(*existing_df.columns).union(existing_df),
            ["game_id"],
            GAME_VERSION_COLUMNS,
        )
        signed_df = latest_df.selectExpr("*", "1 AS n").union(
            existing_df.selectExpr("*", "-1")
        )
        return (
            signed_df.groupBy(*existing_df.columns)
            .agg(F.sum("n").alias("n"))
            .filter("n != 0")
        )

    def _updated_hosts(self, played_changes_df: DataFrame, batch_id: int) -> DataFrame:
        previous_form_df = self.hosts.read(
            as_of=batch_id - 1, matching=played_changes_df.select(HOME_TEAM_KEY)
        )
        previous_games_df = previous_form_df.select(HOME_TEAM_KEY, inline("last_games"))
        candidates_df = previous_games_df.union(
            played_changes_df.filter("n = 1").select(HOME_TEAM_KEY, *RESULT_COLUMNS)
        )
        stale_teams_df = previous_games_df.join(
            played_changes_df.filter("n = -1"), [HOME_TEAM_KEY, "game_id"], "left_semi"
        ).select(HOME_TEAM_KEY)
        if not stale_teams_df.isEmpty():
            candidates_df = candidates_df.join(
                stale_teams_df, HOME_TEAM_KEY, "left_anti"
            ).union(self._history(stale_teams_df, batch_id))

        last_games_df = get_top_n_per_key(
            candidates_df,
            [HOME_TEAM_KEY],
            [desc("kickoff"), desc("game_id")],
            FORM_WINDOW_MATCHES,
        )
        game_counts_df = previous_form_df.select(HOME_TEAM_KEY, "games_played").union(
            played_changes_df.select(HOME_TEAM_KEY, "n")
        )
        return (
            game_counts_df.unionByName(
                last_games_df.select(
                    HOME_TEAM_KEY, struct(*RESULT_COLUMNS).alias("game")
                ),
                allowMissingColumns=True,
            )
            .groupBy(HOME_TEAM_KEY)
            .agg(
                F.sum("games_played").alias("games_played"),
                F.max("game.kickoff").alias("last_kickoff"),
                F.sum("game.points").cast("int").alias("current_form"),
                collect_list("game").alias("last_games"),
            )
        )

    def _history(self, teams_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest version of every home game played by the given teams."""
        return self._played.read(as_of=batch_id, matching=teams_df).select(
            HOME_TEAM_KEY, *RESULT_COLUMNS
        )
