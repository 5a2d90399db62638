"""The reporting job and standalone report plans. Each standalone report derives only the features it uses."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnstile.analysis import headlines, publishing, reports
from turnstile.cleaning import features, history, weather
from turnstile.plans import inputs
from turnstile.session import run_concurrently
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table

REVENUE_INPUT_COLUMNS = ("attendance", "stadium_capacity", "avg_ticket_price_usd")


def run_named_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extra_sql: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the reporting job: write every named report as CSV and return the status of each.

    `extra_sql` maps additional report names to SQL queries over the `matches` and `teams` views.
    """
    clean_df, market_df = run_concurrently(
        spark,
        lambda: inputs.load_clean_matches(spark, data_dir),
        lambda: materialize(inputs.market(spark, data_dir), "market"),
    )
    rivalries = read_table(spark, data_dir, "rivalries")
    return write_reports(
        clean_df, market_df, rivalries, OutputFolder(spark, output_dir), extra_sql
    )


def write_reports(
    clean_df: DataFrame,
    market_df: DataFrame,
    rivalries: DataFrame,
    output: OutputFolder,
    extra_sql: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register the clean and market tables as the temp views `matches` and `teams`, and write all reports."""
    clean_df.createOrReplaceTempView("matches")
    market_df.createOrReplaceTempView("teams")
    extra_builders = {
        name: partial(output.spark.sql, query)
        for name, query in (extra_sql or {}).items()
    }
    return publishing.publish(
        reports.get_report_builders(clean_df, market_df, rivalries) | extra_builders,
        output,
    )


def league_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard overview from the reports saved in `output_dir`, recomputing any that are missing."""
    matches = materialize(
        _matches_with_economics_and_calendar(spark, data_dir).select(
            "season",
            "month",
            "home_team",
            "attendance",
            "attendance_pct",
            "estimated_revenue",
        ),
        "matches",
    )
    output = OutputFolder(spark, output_dir)
    panels = []
    for build_report in (
        reports.attendance_by_season,
        reports.attendance_by_team,
        reports.attendance_by_month,
    ):
        recomputed_df = build_report(matches)
        saved_df = publishing.saved_report(
            output, build_report.__name__, recomputed_df.schema
        )
        panels.append(recomputed_df if saved_df is None else saved_df)
    return headlines.build_overview(matches, *panels)


def avg_attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance, utilization and revenue by home team, with its home venue."""
    return reports.avg_attendance_by_team(
        _matches_with_economics(spark, data_dir), inputs.market(spark, data_dir)
    )


def attendance_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance by season, with the change from the previous season."""
    return reports.attendance_trend_by_year(_matches_with_economics(spark, data_dir))


def day_of_week_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance by day of week."""
    return reports.day_of_week_effect(
        _matches_with_economics_and_calendar(spark, data_dir)
    )


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance in rainy, hot and cold weather."""
    return reports.weather_impact(
        inputs.matches_with_weather(spark, data_dir, "attendance", "is_playoff")
    )


def rivalry_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rivalry and non-rivalry attendance for each home team."""
    rivalries = read_table(spark, data_dir, "rivalries")
    return reports.rivalry_premium(
        features.with_rivalry(inputs.matches(spark, data_dir), rivalries)
    )


def top_10_attended_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-attended matches. Weather and rivalry features are added only for those rows."""
    detail_columns = ["match_id", "away_team", "season", "matchweek", "is_playoff"]
    matches = inputs.matches(spark, data_dir).select(
        *detail_columns, *weather.WEATHER_INPUT_COLUMNS, *REVENUE_INPUT_COLUMNS
    )
    top_matches = materialize(reports.get_top_attended_matches(matches), "largest")
    has_null_temperature = not top_matches.filter("temperature_max IS NULL").isEmpty()
    observations = (
        inputs.materialize_matches(spark, data_dir, *weather.WEATHER_INPUT_COLUMNS)
        if has_null_temperature
        else top_matches
    )
    top_matches = weather.with_weather(top_matches, observations)
    top_matches = features.with_rivalry(
        features.with_economics(top_matches), read_table(spark, data_dir, "rivalries")
    )
    return reports.top_10_attended_matches(top_matches)


def market_size_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance, ticket price and revenue by market tier."""
    return reports.market_size_attendance(
        features.with_market_tier(_matches_with_economics(spark, data_dir))
    )


def form_vs_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regular-season attendance by the home team's recent form."""
    match_columns = [
        "match_id",
        "match_date",
        "home_team",
        "home_goals",
        "away_goals",
        "is_playoff",
    ]
    matches = inputs.materialize_matches(
        spark, data_dir, *match_columns, *REVENUE_INPUT_COLUMNS
    )
    matches_with_form = history.add(
        matches, history.home_matches(matches), history.FORM
    )
    return reports.form_vs_attendance(features.with_economics(matches_with_form))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean match with its features and human-readable labels, for analysts."""
    return reports.model_features(
        inputs.load_clean_matches(
            spark, data_dir, without=reports.FEATURE_REPORT_UNUSED_COLUMNS
        )
    )


def attendance_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance, seasons played and revenue by home team."""
    return reports.attendance_by_team(_matches_with_economics(spark, data_dir))


def attendance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match count, home team count and attendance by season."""
    return reports.attendance_by_season(inputs.matches(spark, data_dir))


def attendance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and utilization by calendar month."""
    return reports.attendance_by_month(
        _matches_with_economics_and_calendar(spark, data_dir)
    )


def top_rivalries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-attended pairings of home and away team."""
    return reports.top_rivalries(
        inputs.matches(spark, data_dir), read_table(spark, data_dir, "rivalries")
    )


def temperature_bucket_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance and utilization by temperature bucket (cold, mild, warm, hot)."""
    matches = inputs.matches_with_weather(spark, data_dir, *REVENUE_INPUT_COLUMNS)
    return reports.temperature_bucket_attendance(features.with_economics(matches))


def playoff_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playoff and regular-season attendance."""
    return reports.playoff_vs_regular(_matches_with_economics(spark, data_dir))


def playoff_premium_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare playoff and regular-season attendance for the same home team and season."""
    return reports.playoff_premium_matched(inputs.matches(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday attendance."""
    return reports.weekend_vs_weekday(
        _matches_with_economics_and_calendar(spark, data_dir)
    )


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity utilization and near-sellout frequency by home team."""
    return reports.capacity_utilization(_matches_with_economics(spark, data_dir))


def _matches_with_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_economics(inputs.matches(spark, data_dir))


def _matches_with_economics_and_calendar(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    return features.with_calendar(_matches_with_economics(spark, data_dir))
