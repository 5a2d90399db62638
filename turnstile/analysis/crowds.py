"""Attendance distribution statistics, overall and per season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    map_from_arrays,
    min_by,
    month,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from turnstile.operators.distributions import (
    compute_histogram,
    compute_quantiles,
    value_counts,
)
from turnstile.operators.keyed import join_lookup
from turnstile.operators.summaries import scalar_aggregate, join_single_row_results

QUARTILES = {"q1": 0.25, "median_attendance": 0.5, "q3": 0.75}
HISTOGRAM_BINS = 60
WHISKER_IQR_MULTIPLIER = 1.5
BASELINE_SEASON = 2019
SEASON_END_MONTH = 10

SKETCH_PERCENTILES = [10, 25, 50, 75, 90]
# Relative rank error is at most 1 / accuracy; distinct count error is about 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def describe_attendance(matches: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and exact quartiles of attendance."""
    counts_df = value_counts(matches, ["attendance"])
    value, n = col("value"), col("n")
    mean = F.sum(value * n) / F.sum(n)
    moments_df = counts_df.withColumn(
        "deviation", value - scalar_aggregate(counts_df, mean)
    ).agg(
        zeroifnull(F.sum(n)).alias("matches"),
        mean.alias("avg_attendance"),
        sqrt(try_divide(F.sum(n * col("deviation") ** 2), F.sum(n) - 1)).alias(
            "std_attendance"
        ),
        F.min(value).alias("min_attendance"),
        F.max(value).alias("max_attendance"),
    )
    summary_df = join_single_row_results(
        moments_df, compute_quantiles(counts_df, QUARTILES)
    )
    return summary_df.select(
        "matches",
        "avg_attendance",
        "std_attendance",
        "min_attendance",
        *QUARTILES,
        "max_attendance",
    )


def compute_attendance_histogram(
    matches: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count the matches in each of `bins` equal-width attendance bins."""
    return compute_histogram(
        value_counts(matches, ["attendance"]), "value", bins, weight="n"
    ).withColumnRenamed("n", "matches")


def compute_boxplot_by_season(matches: DataFrame) -> DataFrame:
    """Compute exact attendance quartiles, whiskers, and low and high outlier counts per season."""
    counts_df = value_counts(matches, ["attendance"], ["season"])
    quartiles_df = compute_quantiles(counts_df, QUARTILES, ["season"]).selectExpr(
        "season", "n AS matches", *QUARTILES
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        join_lookup(counts_df, quartiles_df, "season")
        .groupBy(*quartiles_df.columns)
        .agg(
            least(F.min(when(~is_low_outlier, value)), q1).alias("lower_whisker"),
            greatest(F.max(when(~is_high_outlier, value)), q3).alias("upper_whisker"),
            F.sum(when(is_low_outlier, col("n")).otherwise(0)).alias("low_outliers"),
            F.sum(when(is_high_outlier, col("n")).otherwise(0)).alias("high_outliers"),
        )
        .orderBy("season")
    )


def compute_peak_and_recovery(
    matches: DataFrame, baseline_season: int = BASELINE_SEASON
) -> DataFrame:
    """Flag the peak and in-progress seasons, and compare each season's mean attendance to the pre-pandemic baseline."""
    season = col("season")
    mean = avg("attendance")
    # An unpartitioned window is safe here: it runs after aggregation, on one row per season.
    global_window = Window.partitionBy()
    ends_early = month(F.max("match_date")) < SEASON_END_MONTH
    return (
        matches.groupBy("season")
        .agg(
            count("*").alias("matches"),
            mean.alias("avg_attendance"),
            (season == min_by(season, struct(-mean, season)).over(global_window)).alias(
                "is_peak"
            ),
            ((season == F.max(season).over(global_window)) & ends_early).alias(
                "is_in_progress"
            ),
            (
                mean / F.max(when(season == baseline_season, mean)).over(global_window)
            ).alias("recovery_ratio"),
        )
        .orderBy("season")
    )


def estimate_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate attendance percentiles per season and overall, using mergeable sketches to avoid a sort."""
    estimates = percentile_approx(
        "attendance", [p / 100 for p in SKETCH_PERCENTILES], QUANTILE_ACCURACY
    )
    exploded_estimates = explode(
        map_from_arrays(lit(SKETCH_PERCENTILES), "estimates")
    ).alias("percentile", "estimate")
    rollup_df = _rollup_by_season(matches, estimates.alias("estimates"))
    return rollup_df.select("*", exploded_estimates).select(
        "scope", "percentile", "matches", "estimate"
    )


def estimate_distinct_counts(matches: DataFrame) -> DataFrame:
    """Estimate distinct home teams, venues and pairings per season and overall, using fixed-size HLL sketches."""

    def approx_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_SKETCH_BITS))

    return _rollup_by_season(
        matches,
        approx_distinct(xxhash64("home_team")).alias("hosts"),
        approx_distinct(
            when(col("stadium_name").isNotNull(), xxhash64("stadium_name"))
        ).alias("venues"),
        approx_distinct(xxhash64("home_team", "away_team")).alias("pairings"),
    )


def _rollup_by_season(matches: DataFrame, *aggregates: Column) -> DataFrame:
    scoped_df = matches.withColumn("scope", col("season").cast("string"))
    return (
        scoped_df.rollup("scope")
        .agg(count("*").alias("matches"), *aggregates)
        .fillna({"scope": "all"})
    )
