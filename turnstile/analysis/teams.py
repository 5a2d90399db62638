"""Team-level tables, computed for all teams at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    max_by,
    struct,
)

from turnstile.collection.clubs import select_by_home_team
from turnstile.functions.measures import mean_where
from turnstile.functions.rounding import round_to_bigint
from turnstile.operators.keyed import get_mode_per_key, get_top_n_per_key
from turnstile.operators.summaries import scalar_aggregate
from turnstile.sources.scratch import materialize

TOP_TEAM_COUNT = 3
TOP_OPPONENT_COUNT = 5
MIN_OPPONENT_VISITS = 3


def compute_home_and_away_attendance(matches: DataFrame) -> DataFrame:
    """Return mean home and away attendance for each team that has played both home and away."""
    is_home = col("hosting")
    return (
        matches.selectExpr(
            "stack(2, home_team, true, away_team, false) AS (team, hosting)",
            "attendance",
        )
        .groupBy("team")
        .agg(
            mean_where(is_home).alias("as_home"), mean_where(~is_home).alias("as_away")
        )
        .dropna()
    )


def with_top_team_flags(team_attendance: DataFrame) -> DataFrame:
    """Flag the teams from `compute_home_and_away_attendance` that rank in the top three for home or away attendance."""
    team_attendance = materialize(team_attendance, "draws")

    def is_top_team(metric_col: str) -> Column:
        return array_contains(
            scalar_aggregate(
                team_attendance.orderBy(desc(metric_col), "team").limit(TOP_TEAM_COUNT),
                collect_list("team"),
            ),
            col("team"),
        )

    return team_attendance.withColumn(
        "is_leader", is_top_team("as_home") | is_top_team("as_away")
    )


def build_team_profiles(matches: DataFrame) -> DataFrame:
    """Return each home team's mean attendance, highest-attended match, current capacity and active status."""
    record_sort_key = struct(
        (-col("attendance")).alias("negated"),
        "season",
        "match_date",
        "match_id",
        "away_team",
    )
    season_capacity_stats = matches.groupBy(
        "home_team", "season", "stadium_capacity"
    ).agg(
        count("*").alias("matches"),
        F.sum("attendance").alias("crowd"),
        F.sum("attendance_pct").alias("filled"),
        F.min(record_sort_key).alias("record"),
    )
    record_match = F.min("record")
    capacity_sort_key = struct(
        "season", "matches", -col("stadium_capacity").cast("bigint")
    )
    profiles = season_capacity_stats.groupBy("home_team").agg(
        F.sum("matches").alias("home_matches"),
        (F.sum("crowd") / F.sum("matches")).alias("avg_attendance"),
        (F.sum("filled") * 100 / F.sum("matches")).alias("avg_utilization_pct"),
        (-record_match["negated"]).alias("record_attendance"),
        record_match["away_team"].alias("record_opponent"),
        record_match["match_date"].alias("record_date"),
        F.max("season").alias("latest_season"),
        max_by("stadium_capacity", capacity_sort_key).alias("current_capacity"),
    )
    profiles = materialize(profiles, "host-profiles")
    is_active = col("latest_season") == scalar_aggregate(
        profiles, F.max("latest_season")
    )
    return profiles.select(
        *profiles.columns[:-1], is_active.alias("is_active"), "current_capacity"
    )


def get_top_opponents(matches: DataFrame) -> DataFrame:
    """Return each home team's top five opponents by mean attendance. Infrequent ones qualify only if too few are frequent."""
    pairings = matches.groupBy("home_team", "away_team").agg(
        count("*").alias("visits"),
        avg("attendance").alias("avg_attendance"),
        (count("*") >= MIN_OPPONENT_VISITS).alias("is_frequent"),
    )
    order_by = [desc("avg_attendance"), "away_team"]
    # Only the top five frequent and top five infrequent opponents can qualify, so prune to ten rows per home team.
    candidates = get_top_n_per_key(
        pairings, ["home_team", "is_frequent"], order_by, TOP_OPPONENT_COUNT
    )
    has_too_few_frequent = (
        count_if("is_frequent").over(Window.partitionBy("home_team"))
        < TOP_OPPONENT_COUNT
    )
    eligible = candidates.withColumn("too_few", has_too_few_frequent).filter(
        "is_frequent OR too_few"
    )
    top_opponents = get_top_n_per_key(
        eligible, ["home_team"], order_by, TOP_OPPONENT_COUNT
    )
    return top_opponents.select(
        "home_team", "position", "away_team", "visits", "avg_attendance"
    )


def build_map_points(matches: DataFrame, clubs: DataFrame, season: int) -> DataFrame:
    """Return one map point per home team in a season, with its most frequent venue and capacity and its mean attendance."""
    venue_usage = (
        matches.filter(col("season") == season)
        .groupBy("home_team", "stadium_name", "stadium_capacity")
        .agg(count("*").alias("matches"), F.sum("attendance").alias("crowd"))
    )
    venue_usage = materialize(venue_usage, "venue-usage")
    location_cols = ["city", "state_code", "latitude", "longitude"]
    return (
        venue_usage.groupBy("home_team")
        .agg(
            round_to_bigint(F.sum("crowd") / F.sum("matches")).alias("avg_attendance"),
            F.sum("matches").alias("home_matches"),
        )
        .join(
            get_mode_per_key(venue_usage, ["home_team"], "stadium_name", "matches"),
            "home_team",
            "left",
        )
        .join(
            get_mode_per_key(venue_usage, ["home_team"], "stadium_capacity", "matches"),
            "home_team",
            "left",
        )
        .join(
            select_by_home_team(clubs, "team_abbreviation", *location_cols),
            "home_team",
            "left",
        )
        .withColumnsRenamed(
            {
                "home_team": "team",
                "stadium_name": "stadium",
                "stadium_capacity": "capacity",
            }
        )
        .select(
            "team_abbreviation",
            "team",
            "stadium",
            *location_cols,
            "capacity",
            "avg_attendance",
            "home_matches",
        )
    )
