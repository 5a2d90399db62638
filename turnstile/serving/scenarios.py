"""Validation, feature preparation and scoring for what-if requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when, zeroifnull

from turnstile.cleaning import encoding, features
from turnstile.cleaning.clean_table import CANDIDATE_FEATURES
from turnstile.cleaning.history import DEFAULT_AWAY_DRAW
from turnstile.cleaning.weather import temperature_flags
from turnstile.collection.clubs import select_by_home_team
from turnstile.defaults import DEFAULT_CAPACITY, DEFAULT_TICKET_PRICE
from turnstile.functions.measures import fahrenheit_to_celsius, flag
from turnstile.functions.parsing import nan_to_null
from turnstile.modeling.intervals import Forecaster
from turnstile.operators.summaries import scalar_aggregate
from turnstile.serving.lookups import Lookups

HIGH_UTILIZATION_THRESHOLD_PCT = 80
MEDIUM_UTILIZATION_THRESHOLD_PCT = 60

IS_VALID = "status = 'ok'"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add a `status` column containing "ok" or the rejection reason."""
    in_range = expr(
        "match_month BETWEEN 1 AND 12 AND day_of_week BETWEEN 0 AND 6 AND is_playoff IN (0, 1)"
        " AND temp_f IS NOT NULL AND NOT isnan(temp_f)"
    )
    status = (
        when(
            expr("coalesce(home_team, '') = '' OR coalesce(away_team, '') = ''"),
            "missing_team",
        )
        .when(col("home_team") == col("away_team"), "same_team")
        .when(in_range, "ok")
        .otherwise("bad_input")
    )
    return requests.drop("requested_at").distinct().withColumn("status", status)


def build_model_input(
    validated_df: DataFrame, lookups: Lookups, rivalries: DataFrame
) -> DataFrame:
    """Build all candidate features for each valid request, overriding the home team's defaults with known values.

    Any additional columns in `lookups.defaults` are passed through.
    """
    months = lookups.months.withColumnRenamed("month", "match_month")
    requests = (
        features.with_rivalry(validated_df.filter(IS_VALID), rivalries)
        .join(lookups.visitors, "away_team", "left")
        .join(lookups.defaults, "home_team", "left")
        .join(months, ["match_month", "is_playoff"], "left")
    )
    temp_celsius = fahrenheit_to_celsius(col("temp_f"))
    overrides = {
        **{name: col(name) for name in ("day_of_week", "is_playoff", "is_rivalry")},
        **{name: col(name) for name in ("matchweek", "days_since_season_start")},
        **encoding.build_indicator_columns(
            "season_stage", features.season_stage(col("is_playoff"), col("matchweek"))
        ),
        **temperature_flags(temp_celsius),
        "temperature_max": temp_celsius,
        "season": scalar_aggregate(lookups.venues, F.max("latest_season")),
        "month": col("match_month"),
        "is_weekend": flag(col("day_of_week") >= features.SATURDAY),
        "is_capacity_restricted": lit(0),
        "is_alternate_venue": lit(0),
        "away_team_quality": coalesce("median_quality", "defaults.away_team_quality"),
        "away_team_draw": coalesce("latest_draw", lit(DEFAULT_AWAY_DRAW)),
        "away_team_enc": coalesce("team_enc", lit(encoding.UNKNOWN_TEAM_CODE)),
    }
    source_columns = {
        name: name if name in overrides else f"defaults.{name}"
        for name in CANDIDATE_FEATURES
    }
    feature_exprs = [
        f"coalesce(double({source}), 0D) AS {name}"
        for name, source in source_columns.items()
    ]
    return requests.withColumns(overrides).selectExpr(
        "request_id", *lookups.defaults.drop("defaults").columns, *feature_exprs
    )


def answer(
    requests: DataFrame,
    forecaster: Forecaster,
    lookups: Lookups,
    rivalries: DataFrame,
    clubs: DataFrame,
) -> DataFrame:
    """Validate and score requests, returning one row per request.

    Valid requests get predicted attendance, a prediction interval, gate revenue and capacity utilization.
    Invalid requests get only the rejection reason.
    """
    validated_df = validate_requests(requests)
    # Spark's skew join optimization only applies to two-table joins, so combine the home team lookups first.
    prices = select_by_home_team(clubs, "avg_ticket_price_usd AS listed_price")
    home_team_lookup = lookups.defaults.join(lookups.venues, "home_team").join(
        prices, "home_team", "full"
    )
    scored_df = forecaster.serve(
        build_model_input(
            validated_df, replace(lookups, defaults=home_team_lookup), rivalries
        )
    )

    predicted_attendance = col("prediction")
    price = coalesce(nan_to_null("listed_price"), lit(DEFAULT_TICKET_PRICE))
    capacity = coalesce("current_capacity", lit(DEFAULT_CAPACITY))
    utilization_pct = zeroifnull(try_divide(predicted_attendance * 100, capacity))
    utilization_tier = when(
        utilization_pct > HIGH_UTILIZATION_THRESHOLD_PCT, "high"
    ).when(utilization_pct >= MEDIUM_UTILIZATION_THRESHOLD_PCT, "medium")
    forecasts = scored_df.select(
        "request_id",
        lit("ok").alias("status"),
        "prediction",
        "lower_bound",
        "upper_bound",
        price.alias("ticket_price"),
        capacity.alias("capacity"),
        (predicted_attendance * price).alias("estimated_revenue"),
        utilization_pct.alias("capacity_pct"),
        utilization_tier.otherwise("low").alias("fill_class"),
    )
    rejected_df = validated_df.filter(f"NOT {IS_VALID}").select("request_id", "status")
    return forecasts.unionByName(rejected_df, allowMissingColumns=True)
