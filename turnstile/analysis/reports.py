"""Named business reports.

Each report accepts the clean table, or any match DataFrame with the required columns. Aggregate-only reports
also accept pre-aggregated subtotals. Metrics are rounded once, at the end, using round-half-away-from-zero.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from turnstile.analysis import subtotals
from turnstile.analysis.subtotals import (
    as_subtotals,
    count_matches_where,
    mean_attendance_where,
)
from turnstile.cleaning.features import (
    RESTRICTED_SEASON,
    ROW_FEATURES,
    with_rivalry,
    with_row_features,
)
from turnstile.collection.clubs import select_by_home_team
from turnstile.functions.measures import flag, percent_above
from turnstile.functions.rounding import round_half_away, round_to_bigint
from turnstile.session import run_concurrently
from turnstile.sources.scratch import materialize

log = logging.getLogger(__name__)

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
NEAR_SELLOUT_THRESHOLD = 0.98
MIN_PAIRING_MATCHES = 5
TOP_COUNT = 10
ATTENDANCE_MEASURES = ("attendance", "attendance_pct")

# Overlapping slices of the weather report: (type, value) -> SQL predicate.
WEATHER_SLICES = {
    ("All Games", "All"): "true",
    ("Rain", "Rainy"): "is_rainy = 1",
    ("Rain", "Dry"): "is_rainy = 0",
    ("Temperature", "Extreme Heat (>35C)"): "is_extreme_heat = 1",
    ("Temperature", "Cold (<4C)"): "is_cold = 1",
    ("Temperature", "Normal"): "is_extreme_heat = 0 AND is_cold = 0",
}

FEATURE_REPORT_COLUMNS = (
    "match_id",
    "season",
    "match_date",
    "home_team",
    "away_team",
    "attendance",
    "attendance_pct",
    "estimated_revenue",
    "matchweek",
    "is_playoff",
    "is_rivalry",
    "is_capacity_restricted",
    "season_stage",
    "day_of_week",
    "month",
    "is_weekend",
    "days_since_season_start",
    "temperature_max",
    "precipitation_sum",
    "windspeed_max",
    "is_rainy",
    "is_extreme_heat",
    "is_cold",
    "home_team_form",
    "away_team_quality",
    "days_since_last_home_match",
    "home_team_enc",
    "away_team_enc",
    "away_team_draw",
    "is_alternate_venue",
    "stadium_capacity",
    "metro_population",
    "avg_ticket_price_usd",
    "conference",
    "market_size_tier",
)
FEATURE_REPORT_UNUSED_COLUMNS = (
    "stadium_name",
    "home_goals",
    "away_goals",
    "goal_diff",
    *ROW_FEATURES,
)


def avg_attendance_by_team(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return regular-season metrics per home team, joined with its conference, venue and capacity from the market table."""
    team_cols = ["conference", "stadium_name", "stadium_capacity"]
    regular_season = filter_regular_season(as_subtotals(matches))
    team_stats = regular_season.groupBy("home_team").agg(
        *_attendance_aggs(), _avg_revenue(), _max_attendance()
    )
    return (
        team_stats.join(select_by_home_team(teams, *team_cols), "home_team", "left")
        .select("home_team", *team_cols, *team_stats.columns[1:])
        .orderBy(desc("avg_attendance"), "home_team")
    )


def attendance_trend_by_year(matches: DataFrame) -> DataFrame:
    """Return regular-season metrics per season, with the percentage change from the previous available season."""
    mean = subtotals.mean("attendance")
    # The unpartitioned window runs over the aggregated result, which has only one row per season.
    yoy_change = percent_above(mean, lag(mean).over(Window.orderBy("season")))
    return (
        filter_regular_season(as_subtotals(matches))
        .groupBy("season")
        .agg(
            *_attendance_aggs(),
            _is_restricted_season(),
            round_half_away(yoy_change, 1).alias("yoy_change_pct"),
        )
        .orderBy("season")
    )


def day_of_week_effect(matches: DataFrame) -> DataFrame:
    """Return regular-season attendance and utilization by day of week."""
    day_stats = (
        filter_regular_season(as_subtotals(matches))
        .groupBy("day_of_week")
        .agg(*_attendance_aggs("sample_count"))
    )
    return day_stats.select(
        lit(DAY_NAMES)[col("day_of_week")].alias("day_name"), "*"
    ).orderBy("day_of_week")


def weather_impact(matches: DataFrame) -> DataFrame:
    """Compute regular-season attendance per weather slice in a single pass. Empty slices still produce a row."""
    slices = [
        struct(
            lit(condition_type).alias("condition_type"),
            lit(condition_value).alias("condition_value"),
            count_matches_where(expr(predicate)).alias("sample_count"),
            mean_attendance_where(expr(predicate)).alias("avg_attendance"),
        )
        for (condition_type, condition_value), predicate in WEATHER_SLICES.items()
    ]
    return (
        filter_regular_season(as_subtotals(matches))
        .agg(array_sort(array(*slices)).alias("slices"))
        .select(inline("slices"))
        .withColumn("avg_attendance", round_to_bigint(col("avg_attendance")))
    )


def rivalry_premium(matches: DataFrame) -> DataFrame:
    """Compare regular-season rivalry and non-rivalry attendance for each team that hosted a rivalry match."""
    is_rivalry = col("is_rivalry") == 1
    rivalry_avg = mean_attendance_where(is_rivalry)
    non_rivalry_avg = mean_attendance_where(~is_rivalry)
    return (
        filter_regular_season(as_subtotals(matches))
        .groupBy("home_team")
        .agg(
            count_matches_where(is_rivalry).alias("rivalry_games"),
            round_to_bigint(rivalry_avg).alias("avg_rivalry_attendance"),
            count_matches_where(~is_rivalry).alias("non_rivalry_games"),
            round_to_bigint(non_rivalry_avg).alias("avg_non_rivalry_attendance"),
            round_half_away(percent_above(rivalry_avg, non_rivalry_avg), 1).alias(
                "rivalry_lift_pct"
            ),
        )
        .filter("rivalry_games > 0")
        .orderBy(desc("rivalry_lift_pct"), "home_team")
    )


def get_top_attended_matches(matches: DataFrame) -> DataFrame:
    """Return the top ten matches by attendance, breaking ties by the smaller match ID."""
    return matches.orderBy(desc("attendance"), "match_id").limit(TOP_COUNT)


def top_10_attended_matches(matches: DataFrame) -> DataFrame:
    """Return the top ten matches by attendance, with schedule, weather and revenue details."""
    return get_top_attended_matches(matches).select(
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        "season",
        "matchweek",
        round_to_bigint(col("attendance")).alias("attendance"),
        round_half_away(col("attendance_pct") * 100, 1).alias("utilization_pct"),
        "is_rivalry",
        "is_playoff",
        col("temperature_max").alias("temp_c"),
        "is_rainy",
        round_to_bigint(col("estimated_revenue")).alias("estimated_revenue"),
    )


def market_size_attendance(matches: DataFrame) -> DataFrame:
    """Return regular-season attendance, utilization, ticket price and revenue per market tier."""
    return (
        filter_regular_season(as_subtotals(matches))
        .groupBy("market_size_tier")
        .agg(
            count_distinct("home_team").alias("teams_in_tier"),
            *_attendance_aggs("total_games"),
            round_half_away(subtotals.mean("avg_ticket_price_usd"), 2).alias(
                "avg_ticket_price"
            ),
            _avg_revenue(),
        )
        .orderBy(desc("avg_attendance"), "market_size_tier")
    )


def form_vs_attendance(matches: DataFrame) -> DataFrame:
    """Return regular-season attendance and utilization by the home team's recent form."""
    form_stats = (
        filter_regular_season(as_subtotals(matches, _form_bin()))
        .groupBy("form_bin")
        .agg(*_attendance_aggs("sample_count"))
    )
    return form_stats.orderBy(desc("avg_attendance"), "form_bin")


def model_features(matches: DataFrame) -> DataFrame:
    """Return every match with its targets, features and readable labels, sorted by season and date."""
    projected_df = matches.select(
        *(name for name in FEATURE_REPORT_COLUMNS if name not in ROW_FEATURES)
    )
    sorted_df = projected_df.orderBy("season", "match_date", "home_team", "match_id")
    return with_row_features(sorted_df).selectExpr(*FEATURE_REPORT_COLUMNS)


def attendance_by_team(matches: DataFrame) -> DataFrame:
    """Return attendance, season range and revenue per home team."""
    aggs = [
        _game_count(),
        *_season_range_aggs(),
        _avg_attendance(),
        _max_attendance(),
        _avg_revenue(),
    ]
    team_stats = (
        as_subtotals(matches, *_season_range_columns()).groupBy("home_team").agg(*aggs)
    )
    return team_stats.orderBy(desc("avg_attendance"), "home_team")


def attendance_by_season(matches: DataFrame) -> DataFrame:
    """Return the match count, home team count, and mean and total attendance per season."""
    team_count = count_distinct("home_team").alias("teams")
    total_attendance = round_to_bigint(F.sum("attendance")).alias("total_attendance")
    aggs = [
        _game_count(),
        team_count,
        _avg_attendance(),
        total_attendance,
        _is_restricted_season(),
    ]
    return as_subtotals(matches).groupBy("season").agg(*aggs).orderBy("season")


def attendance_by_month(matches: DataFrame) -> DataFrame:
    """Return attendance and utilization per calendar month."""
    return (
        as_subtotals(matches).groupBy("month").agg(*_attendance_aggs()).orderBy("month")
    )


def top_rivalries(matches: DataFrame, rivalries: DataFrame) -> DataFrame:
    """Return the top ten frequent pairings by mean attendance, with their lift over the home team's overall mean."""
    aggs = [_game_count(), F.sum("attendance").alias("crowd"), _max_attendance()]
    pairings = materialize(
        as_subtotals(matches).groupBy("home_team", "away_team").agg(*aggs), "pairings"
    )
    home_team_means = pairings.groupBy("home_team").agg(
        (F.sum("crowd") / F.sum("games_played")).alias("host_mean")
    )
    mean = col("crowd") / col("games_played")
    order_by = [mean.desc(), "home_team", "away_team"]
    top_pairings = (
        pairings.filter(col("games_played") >= MIN_PAIRING_MATCHES)
        .orderBy(*order_by)
        .limit(TOP_COUNT)
    )
    return (
        with_rivalry(home_team_means.join(top_pairings, "home_team"), rivalries)
        .orderBy(*order_by)
        .select(
            concat_ws(" vs ", "home_team", "away_team").alias("matchup"),
            "home_team",
            "away_team",
            "games_played",
            round_to_bigint(mean).alias("avg_attendance"),
            "max_attendance",
            round_half_away(percent_above(mean, col("host_mean")), 1).alias(
                "lift_vs_home_avg_pct"
            ),
            "is_rivalry",
        )
    )


def temperature_bucket_attendance(matches: DataFrame) -> DataFrame:
    """Return attendance and utilization for each of the four temperature buckets."""
    bucket_stats = (
        as_subtotals(matches, _temperature_bucket())
        .groupBy("temperature_bucket")
        .agg(*_attendance_aggs())
    )
    return bucket_stats.orderBy("temperature_bucket")


def playoff_vs_regular(matches: DataFrame) -> DataFrame:
    """Compare attendance and utilization between the regular season and the playoffs."""
    match_type = when(col("is_playoff") == 1, "Playoff").otherwise("Regular Season")
    match_type_stats = (
        as_subtotals(matches)
        .groupBy(match_type.alias("match_type"))
        .agg(*_attendance_aggs())
    )
    return match_type_stats.orderBy(desc("match_type"))


def playoff_premium_matched(matches: DataFrame) -> DataFrame:
    """Average the playoff premium within each home team and season, to avoid bias from big teams hosting more playoffs."""
    return (
        summarize_home_team_seasons(matches)
        .filter(col("playoff_premium_pct").isNotNull())
        .agg(
            count("*").alias("team_seasons_with_playoff_home_game"),
            F.sum("playoff_games").alias("playoff_games"),
            round_to_bigint(avg("regular_avg")).alias("avg_regular_season_attendance"),
            round_to_bigint(avg("playoff_avg")).alias("avg_playoff_attendance"),
            round_half_away(avg("playoff_premium_pct"), 1).alias(
                "avg_playoff_premium_pct"
            ),
        )
    )


def weekend_vs_weekday(matches: DataFrame) -> DataFrame:
    """Compare attendance and utilization between weekends and weekdays."""
    day_type = when(col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    day_type_stats = (
        as_subtotals(matches)
        .groupBy(day_type.alias("day_type"))
        .agg(*_attendance_aggs())
    )
    return day_type_stats.orderBy(desc("day_type"))


def capacity_utilization(matches: DataFrame) -> DataFrame:
    """Return the venue count, capacity utilization and near-sellout rate per home team."""
    near_sellout_pct = (
        F.sum("near_sellouts") / F.sum(subtotals.MATCH_COUNT_COLUMN) * 100
    )
    return (
        as_subtotals(matches, _near_sellout_flag())
        .groupBy("home_team")
        .agg(
            count_distinct("stadium_name").alias("venues_used"),
            *_attendance_aggs(),
            round_half_away(near_sellout_pct, 1).alias("near_sellout_pct"),
        )
        .orderBy(desc("avg_utilization_pct"), "home_team")
    )


ALL_REPORTS = (
    avg_attendance_by_team,
    attendance_trend_by_year,
    day_of_week_effect,
    weather_impact,
    rivalry_premium,
    top_10_attended_matches,
    market_size_attendance,
    form_vs_attendance,
    model_features,
    attendance_by_team,
    attendance_by_season,
    attendance_by_month,
    top_rivalries,
    temperature_bucket_attendance,
    playoff_vs_regular,
    playoff_premium_matched,
    weekend_vs_weekday,
    capacity_utilization,
)
REPORT_NAMES = tuple(report.__name__ for report in ALL_REPORTS)


def get_report_builders(
    matches: DataFrame, teams: DataFrame, rivalries: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Map each report name to a lazy builder, so that one failing report does not block the others.

    Most reports read one of three subtotal tables, which are materialized here, instead of scanning all matches.
    """
    reports_by_subtotal_builder = {
        _host_subtotals: (
            avg_attendance_by_team,
            rivalry_premium,
            market_size_attendance,
            attendance_by_team,
            capacity_utilization,
        ),
        _season_subtotals: (
            attendance_trend_by_year,
            attendance_by_season,
            playoff_premium_matched,
        ),
        _occasion_subtotals: (
            day_of_week_effect,
            weather_impact,
            form_vs_attendance,
            attendance_by_month,
            temperature_bucket_attendance,
            playoff_vs_regular,
            weekend_vs_weekday,
        ),
    }
    subtotal_tables = run_concurrently(
        matches.sparkSession,
        *(
            partial(_subtotals_or_matches, build, matches)
            for build in reports_by_subtotal_builder
        ),
    )
    source_by_report = {
        report: table
        for table, group in zip(subtotal_tables, reports_by_subtotal_builder.values())
        for report in group
    }
    extra_inputs = {avg_attendance_by_team: [teams], top_rivalries: [rivalries]}
    return {
        report.__name__: partial(
            report, source_by_report.get(report, matches), *extra_inputs.get(report, [])
        )
        for report in ALL_REPORTS
    }


def filter_regular_season(matches: DataFrame) -> DataFrame:
    """Filter out playoff matches."""
    return matches.filter("is_playoff = 0")


def summarize_home_team_seasons(matches: DataFrame) -> DataFrame:
    """Return unrounded overall, regular-season and playoff mean attendance per home team and season."""
    regular_avg = mean_attendance_where(expr("is_playoff = 0"))
    playoff_avg = mean_attendance_where(expr("is_playoff = 1"))
    return (
        as_subtotals(matches)
        .groupBy("home_team", "season")
        .agg(
            _game_count("home_matches"),
            subtotals.mean("attendance").alias("avg_attendance"),
            regular_avg.alias("regular_avg"),
            playoff_avg.alias("playoff_avg"),
            percent_above(playoff_avg, regular_avg).alias("playoff_premium_pct"),
            count_matches_where(expr("is_playoff = 1")).alias("playoff_games"),
        )
    )


def _subtotals_or_matches(
    build: Callable[[DataFrame], DataFrame], matches: DataFrame
) -> DataFrame:
    """Build subtotals, falling back to `matches` on error so that a bad column fails only the reports that use it."""
    try:
        return build(matches)
    except Exception:
        log.exception(
            "Subtotals could not be stored; their reports read the matches instead."
        )
        return matches


def _host_subtotals(matches: DataFrame) -> DataFrame:
    """Materialize subtotals with a few rows per home team and venue."""
    merged = subtotals.merge(
        as_subtotals(matches, _near_sellout_flag(), *_season_range_columns()),
        ["home_team", "is_playoff", "is_rivalry", "market_size_tier", "stadium_name"],
        list(subtotals.MEASURE_COUNT_COLUMNS),
        F.sum("near_sellouts").alias("near_sellouts"),
        *_season_range_aggs(),
    )
    return materialize(merged, "host-subtotals")


def _season_subtotals(matches: DataFrame) -> DataFrame:
    """Materialize subtotals by home team, season and playoff flag."""
    merged = subtotals.merge(
        as_subtotals(matches),
        ["home_team", "season", "is_playoff"],
        ATTENDANCE_MEASURES,
    )
    return materialize(merged, "season-subtotals")


def _occasion_subtotals(matches: DataFrame) -> DataFrame:
    """Materialize subtotals by calendar, weather and form. At most a few thousand rows result, so coalesce to one partition."""
    flag_cols = ["is_playoff", "is_weekend", "is_rainy", "is_extreme_heat", "is_cold"]
    group_cols = [*flag_cols, "month", "day_of_week", "form_bin", "temperature_bucket"]
    merged = subtotals.merge(
        as_subtotals(matches, _form_bin(), _temperature_bucket()),
        group_cols,
        ATTENDANCE_MEASURES,
    )
    return materialize(merged, "occasion-subtotals").coalesce(1)


def _season_range_columns() -> list[Column]:
    return [col("season").alias("first_season"), col("season").alias("last_season")]


def _season_range_aggs() -> list[Column]:
    return [
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
    ]


def _form_bin() -> Column:
    form = col("home_team_form")
    return (
        when(form <= 3, "0-3 pts (Poor)")
        .when(form <= 6, "4-6 pts (Average)")
        .when(form <= 9, "7-9 pts (Good)")
        .otherwise("10-15 pts (Excellent)")
        .alias("form_bin")
    )


def _temperature_bucket() -> Column:
    temp_c = col("temperature_max")
    return (
        when(temp_c < 10, "1. Cold (<10C / <50F)")
        .when(temp_c < 20, "2. Mild (10-20C / 50-68F)")
        .when(temp_c < 30, "3. Warm (20-30C / 68-86F)")
        .otherwise("4. Hot (>=30C / >=86F)")
        .alias("temperature_bucket")
    )


def _near_sellout_flag() -> Column:
    return flag(col("attendance_pct") >= NEAR_SELLOUT_THRESHOLD).alias("near_sellouts")


def _game_count(name: str = "games_played") -> Column:
    return F.sum(subtotals.MATCH_COUNT_COLUMN).alias(name)


def _avg_attendance() -> Column:
    return round_to_bigint(subtotals.mean("attendance")).alias("avg_attendance")


def _max_attendance() -> Column:
    return round_to_bigint(F.max(subtotals.MAX_ATTENDANCE_COLUMN)).alias(
        "max_attendance"
    )


def _avg_revenue() -> Column:
    return round_to_bigint(subtotals.mean("estimated_revenue")).alias(
        "avg_estimated_revenue"
    )


def _is_restricted_season() -> Column:
    return flag(col("season") == RESTRICTED_SEASON).alias("is_restricted_season")


def _attendance_aggs(count_name: str = "games_played") -> list[Column]:
    utilization = round_half_away(subtotals.mean("attendance_pct") * 100, 1).alias(
        "avg_utilization_pct"
    )
    return [_game_count(count_name), _avg_attendance(), utilization]
