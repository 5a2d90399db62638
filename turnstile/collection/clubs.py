"""Lookups on the manually maintained club list, joined to matches by team name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnstile.operators.keyed import get_top_n_per_key


def select_by_home_team(clubs: DataFrame, *columns: str) -> DataFrame:
    """Select SQL expressions from a club table, with `home_team` as the join key.

    Team names are deduplicated, keeping the row with the lowest abbreviation, so a join never duplicates a match.
    """
    return get_top_n_per_key(clubs, ["team_name"], ["team_abbreviation"], 1).selectExpr(
        "team_name AS home_team", *columns
    )
