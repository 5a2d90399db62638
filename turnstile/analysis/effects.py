"""Effects of the calendar, weather, away team and rivalries on attendance."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    covar_pop,
    expr,
    try_divide,
    var_pop,
    when,
)

from turnstile.cleaning.clean_table import CANDIDATE_FEATURES
from turnstile.functions.measures import (
    correlation,
    celsius_to_fahrenheit,
    has_multiple_values,
)
from turnstile.operators.keyed import join_lookup
from turnstile.operators.summaries import create_summary_df

MARQUEE_ERA_START = datetime.date(2023, 8, 1)
TOP_CORRELATION_COUNT = 15
CORRELATION_TIE_TOLERANCE = 1e-12

# Temperature bands in Fahrenheit: label -> (inclusive lower bound, exclusive upper bound).
TEMPERATURE_BANDS = {
    "<40°F": (-60, 40),
    "40s": (40, 50),
    "50s": (50, 60),
    "60s": (60, 70),
    "70s": (70, 80),
    "80s": (80, 90),
    "90°F+": (90, 160),
}


def summarize_by_month_and_weekday(matches: DataFrame) -> DataFrame:
    """Compute mean attendance and temperature per month and per weekday."""
    buckets = expr(
        "stack(2, 'month', month, 'day_of_week', day_of_week) AS (dimension, bucket)"
    )
    return (
        matches.select(buckets, "attendance", "temperature_max")
        .groupBy("dimension", "bucket")
        .agg(
            F.count("*").alias("matches"),
            avg("attendance").alias("avg_attendance"),
            celsius_to_fahrenheit(avg("temperature_max")).alias("avg_temp_f"),
        )
    )


def with_relative_attendance(matches: DataFrame) -> DataFrame:
    """Add attendance relative to the home team's season mean. Expects `matches` to be materialized."""
    season_means_df = matches.groupBy("home_team", "season").agg(
        avg("attendance").alias("host_season_avg")
    )
    relative_attendance = F.col("attendance") / F.col("host_season_avg") - 1
    return join_lookup(matches, season_means_df, ["home_team", "season"]).withColumn(
        "rel_attendance", relative_attendance
    )


def compute_away_team_lift(
    matches: DataFrame, since: datetime.date = MARQUEE_ERA_START
) -> DataFrame:
    """Compute each away team's attendance lift over the home team's season mean, for matches on or after `since`."""
    return (
        with_relative_attendance(matches)
        .filter(F.col("match_date") >= since)
        .groupBy("away_team")
        .agg(
            F.count("*").alias("matches"),
            (avg("rel_attendance") * 100).alias("lift_pct"),
        )
    )


def compute_rivalry_lift(matches: DataFrame) -> DataFrame:
    """Compute attendance lift over the home team's season mean for rivalry and non-rivalry matches."""
    return (
        _sum_relative_attendance(matches, ["is_rivalry"])
        .groupBy("is_rivalry")
        .agg(*_mean_effect_aggs("lift_pct"))
    )


def compute_weather_effects(matches: DataFrame) -> DataFrame:
    """Compute regular-season attendance relative to the home team's season mean, by temperature band and by rain."""
    temp_f = celsius_to_fahrenheit(F.col("temperature_max"))
    band = coalesce(
        *(
            when((temp_f >= low) & (temp_f < high), label)
            for label, (low, high) in TEMPERATURE_BANDS.items()
        )
    )
    unpivot_expr = "stack(2, 'temperature', warmth, 'rain', if(is_rainy = 1, 'rainy', 'dry')) AS (factor, band)"
    return (
        _sum_relative_attendance(
            matches.withColumn("warmth", band), ["is_playoff", "warmth", "is_rainy"]
        )
        .filter("is_playoff = 0")
        .selectExpr(unpivot_expr, "matches", "relative_total")
        .filter("band IS NOT NULL")
        .groupBy("factor", "band")
        .agg(*_mean_effect_aggs("effect_pct"))
    )


def fit_temperature_trend(matches: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of attendance against temperature in Fahrenheit."""
    temp_f = celsius_to_fahrenheit(F.col("temperature_max"))
    slope = when(
        has_multiple_values(temp_f),
        try_divide(covar_pop(temp_f, "attendance"), var_pop(temp_f)),
    )
    return matches.agg(
        F.count("*").alias("matches"),
        correlation(temp_f, "attendance").alias("correlation"),
        slope.alias("slope"),
        (avg("attendance") - slope * avg(temp_f)).alias("intercept"),
    )


def rank_features_by_correlation(
    features: DataFrame, count: int = TOP_CORRELATION_COUNT
) -> DataFrame:
    """Rank the pre-match features by absolute correlation with attendance."""
    feature_cols = [F.col(name).cast("double") for name in CANDIDATE_FEATURES]
    correlations_df = features.agg(
        *(
            correlation(col, when(col.isNotNull(), F.col("attendance")))
            for col in feature_cols
        )
    )
    remaining = {
        index: r for index, r in enumerate(correlations_df.first()) if r is not None
    }
    ranking = []
    while remaining and len(ranking) < count:
        max_abs_corr = max(map(abs, remaining.values()))
        index = min(
            index
            for index, r in remaining.items()
            if abs(r) >= max_abs_corr - CORRELATION_TIE_TOLERANCE
        )
        ranking.append(
            (CANDIDATE_FEATURES[index], len(ranking) + 1, remaining.pop(index))
        )
    return create_summary_df(
        features.sparkSession,
        ranking,
        "feature string, position int, correlation double",
    )


def _sum_relative_attendance(
    matches: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum relative attendance by home team, season and `group_cols`, without joining means back to matches.

    The grouping columns have low cardinality, so window partitions stay small even for the team with the most matches.
    """
    totals_df = matches.groupBy("home_team", "season", *group_cols).agg(
        F.count("*").alias("matches"), F.sum("attendance").alias("crowd")
    )
    team_season_window = Window.partitionBy("home_team", "season")
    season_mean = F.sum("crowd").over(team_season_window) / F.sum("matches").over(
        team_season_window
    )
    return totals_df.withColumn(
        "relative_total", F.col("crowd") / season_mean - F.col("matches")
    )


def _mean_effect_aggs(output_col: str) -> list[Column]:
    return [
        F.sum("matches").alias("matches"),
        (F.sum("relative_total") * 100 / F.sum("matches")).alias(output_col),
    ]
