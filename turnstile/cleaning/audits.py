"""Data quality audits of the rows dropped and the values imputed during cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit

from turnstile.cleaning.screening import IMPLAUSIBLE_ATTENDANCE, KEPT, OUTCOMES
from turnstile.defaults import DEFAULT_CAPACITY
from turnstile.operators.distributions import compute_quantiles, value_counts

OVER_CAPACITY_PERCENT = 105

NUMERIC_INPUTS = (
    "attendance",
    "matchweek",
    "home_goals",
    "away_goals",
    "stadium_capacity",
    "metro_population",
    "avg_ticket_price_usd",
    "temperature_max",
    "precipitation_sum",
    "windspeed_max",
)


def count_outcomes_by_season(screened_df: DataFrame) -> DataFrame:
    """Count the rows dropped by each rule and the anomalies among the retained rows, per season."""
    outcome = col("outcome")
    attendance = col("attendance")
    is_kept = outcome == KEPT
    capacity = coalesce("stadium_capacity", lit(DEFAULT_CAPACITY)).cast("double")
    return (
        screened_df.groupBy("season")
        .agg(
            count("*").alias("raw_rows"),
            *(count_if(outcome == name).alias(name) for name in OUTCOMES),
            count_if((outcome == IMPLAUSIBLE_ATTENDANCE) & (attendance == 0)).alias(
                "zero_attendance"
            ),
            count_if(
                is_kept & (attendance * 100 > capacity * OVER_CAPACITY_PERCENT)
            ).alias("over_capacity"),
            count_if(is_kept & col("temperature_max").isNull()).alias(
                "imputed_temperature"
            ),
        )
        .orderBy("season")
    )


def profile_missing_values(matches: DataFrame) -> DataFrame:
    """Return each numeric input's null count before imputation, and its median as a candidate fill value."""
    counts = value_counts(matches, NUMERIC_INPUTS)
    column_names_df = matches.sparkSession.range(1).select(
        explode(lit(list(NUMERIC_INPUTS))).alias("measure")
    )
    null_counts = counts.filter(col("value").isNull()).selectExpr(
        "measure", "n AS gaps"
    )
    return (
        compute_quantiles(counts, {"median": 0.5})
        .unionByName(null_counts, allowMissingColumns=True)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(col("measure").alias("column_name"))
        .agg(
            F.sum("gaps").alias("null_count"),
            F.sum("n").alias("value_count"),
            F.max("median").alias("fill_value"),
        )
        .fillna(0)
    )
