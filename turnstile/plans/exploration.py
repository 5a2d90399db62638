"""Exploratory statistics and team-level dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.analysis import crowds, effects, headlines, reports, teams
from turnstile.cleaning import features
from turnstile.plans import inputs
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table

MAP_SEASON = 2025
VENUE_MAP_OUTPUT = "venue_map"


def explore_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job: return one row of findings on attendance, teams, playoffs, calendar and weather."""
    return headlines.compute_key_findings(
        inputs.load_clean_matches(
            spark, data_dir, without=headlines.FINDINGS_UNUSED_COLUMNS
        )
    )


def season_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league-wide mean attendance and the playoff, weekend and summer lifts."""
    return headlines.compute_mean_and_lifts(
        features.with_calendar(inputs.matches(spark, data_dir))
    )


def team_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the teams with the highest and lowest home attendance, and the lowest among active teams."""
    return headlines.find_best_and_worst_teams(inputs.matches(spark, data_dir))


def draw_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the range of mean attendance across home teams with the range across away teams."""
    return headlines.compute_attendance_spread(inputs.matches(spark, data_dir))


def attendance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance summary statistics: count, mean, spread, quartiles, min and max."""
    return crowds.describe_attendance(inputs.matches(spark, data_dir))


def attendance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches in equal-width attendance bins."""
    return crowds.compute_attendance_histogram(inputs.matches(spark, data_dir))


def season_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance quartiles, whiskers and outlier counts per season."""
    return crowds.compute_boxplot_by_season(inputs.matches(spark, data_dir))


def season_peak_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the peak season and any incomplete season, and compare each season with the last pre-pandemic one."""
    return crowds.compute_peak_and_recovery(inputs.matches(spark, data_dir))


def approx_attendance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate attendance percentiles per season and overall in a single pass."""
    return crowds.estimate_quantiles(inputs.matches(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of home teams, venues and matchups per season and overall in a single pass."""
    return crowds.estimate_distinct_counts(inputs.matches(spark, data_dir))


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean attendance and temperature by month and by day of week."""
    matches = inputs.matches_with_weather(spark, data_dir, "season", "attendance")
    return effects.summarize_by_month_and_weekday(features.with_calendar(matches))


def relative_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize attendance by the home team's season mean so that teams of different sizes are comparable."""
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "home_team", "season", "attendance"
    )
    return effects.with_relative_attendance(matches).select(
        "match_id", "host_season_avg", "rel_attendance"
    )


def weather_band_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of temperature bands and rain on attendance relative to the home team's season mean."""
    return effects.compute_weather_effects(
        inputs.matches_with_weather(
            spark, data_dir, "season", "attendance", "is_playoff"
        )
    )


def temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between attendance and temperature, and fit a linear trend."""
    return effects.fit_temperature_trend(
        inputs.matches_with_weather(spark, data_dir, "attendance")
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pre-match features most strongly correlated with attendance."""
    return effects.rank_features_by_correlation(inputs.stored_features(spark, data_dir))


def visitor_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's attendance lift in recent away matches, relative to the home teams' means."""
    columns = ["home_team", "away_team", "season", "match_date", "attendance"]
    return effects.compute_away_team_lift(
        inputs.materialize_matches(spark, data_dir, *columns)
    )


def rivalry_relative_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league-wide attendance lift of rivalry matches, relative to each home team's season mean."""
    rivalries = read_table(spark, data_dir, "rivalries")
    return effects.compute_rivalry_lift(
        features.with_rivalry(inputs.matches(spark, data_dir), rivalries)
    )


def home_vs_away_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean home and away attendance, and flag the top teams on each metric."""
    return teams.with_top_team_flags(
        teams.compute_home_and_away_attendance(inputs.matches(spark, data_dir))
    )


def team_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home team's mean attendance, best-attended match, utilization and current capacity."""
    return teams.build_team_profiles(
        features.with_economics(inputs.matches(spark, data_dir))
    )


def team_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall, regular-season and playoff mean attendance by home team and season."""
    return reports.summarize_home_team_seasons(inputs.matches(spark, data_dir)).drop(
        "playoff_games"
    )


def top5_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five opponents by attendance for each home team."""
    return teams.get_top_opponents(inputs.matches(spark, data_dir))


def venue_map_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = MAP_SEASON,
) -> DataFrame:
    """Write one map point per home team in `season` as CSV, for use in a mapping tool."""
    matches = features.with_economics(inputs.matches(spark, data_dir))
    points = materialize(
        teams.build_map_points(matches, read_table(spark, data_dir, "clubs"), season),
        "map-points",
    )
    OutputFolder(spark, output_dir).write_csv(VENUE_MAP_OUTPUT, points)
    return points
