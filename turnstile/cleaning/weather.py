"""Impute missing match-day weather and flag rain, heat and cold."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from turnstile.functions.measures import flag
from turnstile.functions.rounding import round_half_even
from turnstile.operators.keyed import join_lookup

DEFAULT_TEMPERATURE_C = 20.0
RAINY_ABOVE_MM = 5
HOT_ABOVE_C = 35
COLD_BELOW_C = 4

WEATHER_INPUT_COLUMNS = (
    "home_team",
    "match_date",
    "temperature_max",
    "precipitation_sum",
    "windspeed_max",
)


def temperature_flags(degrees_celsius: Column) -> dict[str, Column]:
    """Return the heat and cold flag columns for a temperature."""
    return {
        "is_extreme_heat": flag(degrees_celsius > HOT_ABOVE_C),
        "is_cold": flag(degrees_celsius < COLD_BELOW_C),
    }


def compute_home_team_climates(matches: DataFrame) -> DataFrame:
    """Return `host_climate` for each home team: a map from calendar month to mean temperature across all years."""
    monthly_means_df = matches.groupBy("home_team", _month()).agg(_mean_temperature())
    temperature_by_month = map_from_entries(collect_list(struct("month", "degrees")))
    return monthly_means_df.groupBy("home_team").agg(
        temperature_by_month.alias("host_climate")
    )


def league_climate(matches: DataFrame) -> list[float]:
    """Return the league-wide mean temperatures for January to December, with a default for months without data."""
    monthly_means = dict(
        matches.groupBy(_month()).agg(_mean_temperature()).dropna().collect()
    )
    return [monthly_means.get(month, DEFAULT_TEMPERATURE_C) for month in range(1, 13)]


def fill(matches: DataFrame, league: Sequence[float]) -> DataFrame:
    """Impute and flag weather. Temperatures come from the `host_climate` column, falling back to `league_climate` means."""
    month = F.month("match_date")
    fallback_temperature = coalesce(
        try_element_at("host_climate", month), element_at(lit(np.array(league)), month)
    )
    imputed_df = matches.withColumns(
        {
            "is_imputed": flag(col("temperature_max").isNull()),
            "is_rainy": flag(col("precipitation_sum") > RAINY_ABOVE_MM),
            "temperature_max": coalesce(
                bround("temperature_max", 1), fallback_temperature
            ),
            "precipitation_sum": zeroifnull("precipitation_sum"),
            "windspeed_max": zeroifnull("windspeed_max"),
        }
    )
    return imputed_df.withColumns(temperature_flags(col("temperature_max"))).drop(
        "host_climate"
    )


def with_weather(
    matches: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Impute and flag weather for materialized matches. Only the few rows with a null temperature are joined.

    Means are computed from `reference_df`, which defaults to all matches. Pass only earlier seasons to
    prevent future weather from leaking into the imputed values.
    """
    reference_df = matches if reference_df is None else reference_df
    is_missing = col("temperature_max").isNull()
    missing_with_climate_df = join_lookup(
        matches.filter(is_missing),
        compute_home_team_climates(reference_df),
        "home_team",
    )
    return fill(
        matches.filter(~is_missing).unionByName(
            missing_with_climate_df, allowMissingColumns=True
        ),
        league_climate(reference_df),
    )


def _month() -> Column:
    return F.month("match_date").alias("month")


def _mean_temperature() -> Column:
    return round_half_even(avg("temperature_max"), 1).alias("degrees")
