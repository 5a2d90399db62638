"""Summary metrics for dashboards and briefings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    min_by,
    struct,
    when,
)

from turnstile.analysis import effects, reports, teams
from turnstile.cleaning.clean_table import POST_MATCH_COLUMNS, with_indicators
from turnstile.functions.measures import mean_where, percent_above
from turnstile.functions.rounding import round_half_away, round_to_bigint
from turnstile.operators.distributions import compute_medians
from turnstile.operators.summaries import join_single_row_results
from turnstile.session import run_concurrently

FINDINGS_COLUMNS = (
    "matches",
    "first_season",
    "last_season",
    "avg_attendance",
    "median_attendance",
    "peak_season",
    "top_team",
    "bottom_team",
    "bottom_active_team",
    "home_spread",
    "away_spread",
    "best_road_team",
    "raw_playoff_premium_pct",
    "weekend_pct",
    "summer_vs_spring_pct",
    "matched_playoff_premium_pct",
    "cold_pct",
    "hot_pct",
    "rain_pct",
    "top_feature",
    "top_correlation",
)
FINDINGS_UNUSED_COLUMNS = (
    "match_id",
    "stadium_name",
    "home_goals",
    "away_goals",
    *POST_MATCH_COLUMNS,
)
HEADLINE_BANDS = {"cold_pct": "<40°F", "hot_pct": "90°F+", "rain_pct": "rainy"}


def build_overview(
    matches: DataFrame, by_season: DataFrame, by_team: DataFrame, by_month: DataFrame
) -> DataFrame:
    """Build the dashboard panels as (panel, label, figure) rows from the matches and the season, team and month reports."""
    kpis = matches.agg(
        count("*").alias("matches"),
        count_distinct("season").alias("seasons"),
        round_to_bigint(avg("attendance")).alias("avg_attendance"),
        round_half_away(avg("attendance_pct") * 100, 1).alias("capacity_filled_pct"),
    ).unpivot([], None, "label", "figure")
    top_teams = by_team.orderBy(desc("avg_attendance"), "home_team").limit(
        reports.TOP_COUNT
    )
    panels = [
        kpis.selectExpr("'kpi' AS panel", "label", "figure"),
        by_season.selectExpr("'season'", "string(season)", "double(avg_attendance)"),
        top_teams.selectExpr("'top_team'", "home_team", "double(avg_attendance)"),
        by_month.selectExpr("'month'", "string(month)", "double(avg_attendance)"),
    ]
    return reduce(DataFrame.union, panels)


def compute_key_findings(clean_df: DataFrame) -> DataFrame:
    """Return one row of key findings for a materialized clean table. Undefined metrics are null."""
    median_df, top_feature_df = run_concurrently(
        clean_df.sparkSession,
        lambda: compute_medians(clean_df, ["attendance"]),
        lambda: effects.rank_features_by_correlation(
            with_indicators(clean_df), count=1
        ),
    )
    mean = avg("attendance").alias("mean")
    band_aggs = [
        F.max(when(col("band") == band, col("effect_pct"))).alias(name)
        for name, band in HEADLINE_BANDS.items()
    ]
    findings = join_single_row_results(
        compute_mean_and_lifts(clean_df),
        median_df.selectExpr("median AS median_attendance"),
        clean_df.groupBy("season")
        .agg(mean)
        .agg(_first("season", -col("mean")).alias("peak_season")),
        find_best_and_worst_teams(clean_df),
        compute_attendance_spread(clean_df),
        reports.summarize_home_team_seasons(clean_df).agg(
            avg("playoff_premium_pct").alias("matched_playoff_premium_pct")
        ),
        effects.compute_weather_effects(clean_df).agg(*band_aggs),
        top_feature_df.selectExpr(
            "feature AS top_feature", "correlation AS top_correlation"
        ),
    )
    return findings.selectExpr(*FINDINGS_COLUMNS)


def compute_mean_and_lifts(matches: DataFrame) -> DataFrame:
    """Return one row with mean attendance and the playoff, weekend and summer-vs-spring percentage lifts."""
    is_playoff = col("is_playoff") == 1
    is_weekend = col("is_weekend") == 1
    summer_avg = mean_where(expr("is_playoff = 0 AND month BETWEEN 6 AND 8"))
    spring_avg = mean_where(expr("is_playoff = 0 AND month BETWEEN 3 AND 5"))
    return matches.agg(
        count("*").alias("matches"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        avg("attendance").alias("avg_attendance"),
        # Round the means first so the premium is consistent with the two averages in the playoff report.
        percent_above(
            round_to_bigint(mean_where(is_playoff)),
            round_to_bigint(mean_where(~is_playoff)),
        ).alias("raw_playoff_premium_pct"),
        percent_above(mean_where(is_weekend), mean_where(~is_weekend)).alias(
            "weekend_pct"
        ),
        percent_above(summer_avg, spring_avg).alias("summer_vs_spring_pct"),
    )


def find_best_and_worst_teams(matches: DataFrame) -> DataFrame:
    """Return one row with the top, bottom and bottom active team by mean home attendance."""
    team_stats = matches.groupBy("home_team").agg(
        avg("attendance").alias("mean"), F.max("season").alias("latest")
    )
    mean = col("mean")
    return team_stats.agg(
        _first("home_team", -mean).alias("top_team"),
        _first("home_team", mean).alias("bottom_team"),
        _first("home_team", -col("latest").cast("bigint"), mean).alias(
            "bottom_active_team"
        ),
    )


def compute_attendance_spread(matches: DataFrame) -> DataFrame:
    """Return one row with the range of mean home and away attendance across teams, and the top team by away attendance."""
    return teams.compute_home_and_away_attendance(matches).agg(
        (F.max("as_home") - F.min("as_home")).alias("home_spread"),
        (F.max("as_away") - F.min("as_away")).alias("away_spread"),
        _first("team", -col("as_away")).alias("best_road_team"),
    )


def _first(label_col: str, *order_by: Column) -> Column:
    """Return an aggregate for the first `label_col` value in `order_by` order, breaking ties by the smallest value."""
    return min_by(label_col, struct(*order_by, label_col))
