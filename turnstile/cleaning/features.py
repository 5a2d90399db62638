"""Match features that do not depend on the order of matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    least,
    lit,
    map_from_entries,
    month,
    rint,
    struct,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from turnstile.defaults import (
    DEFAULT_CAPACITY,
    DEFAULT_POPULATION,
    DEFAULT_TICKET_PRICE,
)
from turnstile.functions.measures import flag
from turnstile.functions.rounding import round_scaled
from turnstile.operators.keyed import join_lookup, get_mode_per_key
from turnstile.sources.scratch import materialize

RESTRICTED_SEASON = 2021
SATURDAY = 5
MAX_UTILIZATION = 1.05
LAST_EARLY_MATCHWEEK = 5
LAST_MID_MATCHWEEK = 25
LARGE_MARKET_POPULATION = 5_000_000
MEDIUM_MARKET_POPULATION = 1_000_000

# These are derived from the other columns of a cleaned match, so they need not be persisted or shuffled.
ROW_FEATURES = (
    "day_of_week",
    "month",
    "is_weekend",
    "is_capacity_restricted",
    "attendance_pct",
    "estimated_revenue",
    "season_stage",
    "market_size_tier",
)


def with_row_features(matches: DataFrame) -> DataFrame:
    """Add the `ROW_FEATURES` and fill nulls in the columns they are derived from."""
    return with_market_tier(with_stage(with_economics(with_calendar(matches))))


def with_calendar(matches: DataFrame) -> DataFrame:
    """Add the weekday (0 is Monday), the month, and the weekend and restricted-season flags."""
    return matches.withColumns(
        {
            "day_of_week": weekday("match_date"),
            "month": month("match_date"),
            "is_weekend": flag(weekday("match_date") >= SATURDAY),
            "is_capacity_restricted": flag(col("season") == RESTRICTED_SEASON),
        }
    )


def season_starts(matches: DataFrame) -> DataFrame:
    """Return each season's first match date across all teams, materialized so Spark has accurate size statistics."""
    starts = matches.groupBy("season").agg(F.min("match_date").alias("season_start"))
    return materialize(starts, "season-starts")


def with_season_progress(matches: DataFrame, starts: DataFrame) -> DataFrame:
    """Add the number of days since the season's start date, as computed by `season_starts`."""
    days_since_start = datediff("match_date", "season_start")
    return (
        matches.join(starts, "season", "left")
        .withColumn("days_since_season_start", days_since_start)
        .drop("season_start")
    )


def with_economics(matches: DataFrame) -> DataFrame:
    """Fill missing capacity and ticket price, then add capacity utilization and estimated ticket revenue.

    Listed capacities often describe a reduced layout that is opened up for big matches, so
    utilization is capped while attendance and revenue are not.
    """
    capacity = coalesce("stadium_capacity", lit(DEFAULT_CAPACITY))
    price = coalesce("avg_ticket_price_usd", lit(DEFAULT_TICKET_PRICE))
    # A capacity of 0 makes the ratio null, which `least` ignores, so the venue gets MAX_UTILIZATION.
    utilization = greatest(
        least(try_divide("attendance", capacity), lit(MAX_UTILIZATION)), lit(0.0)
    )
    return matches.withColumns(
        {
            "stadium_capacity": capacity,
            "avg_ticket_price_usd": price,
            "attendance_pct": round_scaled(utilization, 4),
            "estimated_revenue": rint(col("attendance") * price),
        }
    )


def with_goals(matches: DataFrame) -> DataFrame:
    """Fill missing goals with 0 and add the goal difference."""
    filled_goals = {name: zeroifnull(name) for name in ("home_goals", "away_goals")}
    return matches.withColumns(
        filled_goals
        | {"goal_diff": filled_goals["home_goals"] - filled_goals["away_goals"]}
    )


def season_stage(is_playoff: Column, matchweek: Column) -> Column:
    """Classify a match as Playoff, or as Early, Mid or Late by matchweek; null for a non-playoff match without one."""
    return (
        when(is_playoff == 1, "Playoff")
        .when(matchweek <= LAST_EARLY_MATCHWEEK, "Early")
        .when(matchweek <= LAST_MID_MATCHWEEK, "Mid")
        .when(matchweek > LAST_MID_MATCHWEEK, "Late")
    )


def with_stage(matches: DataFrame) -> DataFrame:
    """Add the season stage. A non-playoff match without a matchweek defaults to mid-season."""
    stage = season_stage(col("is_playoff"), col("matchweek"))
    return matches.withColumn("season_stage", coalesce(stage, lit("Mid")))


def with_market_tier(matches: DataFrame) -> DataFrame:
    """Fill missing population and add the market size tier. A population of 0 means unknown and maps to Medium."""
    population = coalesce("metro_population", lit(DEFAULT_POPULATION))
    tier = (
        when(population >= LARGE_MARKET_POPULATION, "Large")
        .when((population >= MEDIUM_MARKET_POPULATION) | (population == 0), "Medium")
        .otherwise("Small")
    )
    return matches.withColumns(
        {"metro_population": population, "market_size_tier": tier}
    )


def build_rivalry_pairs(rivalries: DataFrame) -> DataFrame:
    """Return the distinct rivalry pairs in both home/away orders, with `is_rivalry` set to 1."""
    symmetric_pairs_sql = (
        "stack(2, team_a, team_b, team_b, team_a) AS (home_team, away_team)"
    )
    return (
        rivalries.selectExpr(symmetric_pairs_sql)
        .distinct()
        .withColumn("is_rivalry", lit(1))
    )


def group_rivals_by_away_team(rivalries: DataFrame) -> DataFrame:
    """Collect each away team's rival home teams into a `rival_hosts` array."""
    return (
        build_rivalry_pairs(rivalries)
        .groupBy("away_team")
        .agg(collect_list("home_team").alias("rival_hosts"))
    )


def with_rival_host_flag(matches: DataFrame) -> DataFrame:
    """Add `is_rivalry`. Requires the `rival_hosts` column from `group_rivals_by_away_team`, and drops it."""
    is_rivalry = flag(array_contains("rival_hosts", col("home_team")))
    return matches.withColumn("is_rivalry", is_rivalry).drop("rival_hosts")


def with_rivalry(fixtures: DataFrame, rivalries: DataFrame) -> DataFrame:
    """Add `is_rivalry`: whether the home and away teams are listed as rivals, in either order."""
    return join_lookup(
        fixtures, build_rivalry_pairs(rivalries), ["home_team", "away_team"]
    ).fillna({"is_rivalry": 0})


def compute_primary_venues(matches: DataFrame) -> DataFrame:
    """Return `usual_venues` for each home team: a map from season to its most frequent venue."""
    venue_by_season = get_mode_per_key(matches, ["home_team", "season"], "stadium_name")
    venue_map = map_from_entries(collect_list(struct("season", "stadium_name")))
    return venue_by_season.groupBy("home_team").agg(venue_map.alias("usual_venues"))


def with_alternate_venue(matches: DataFrame) -> DataFrame:
    """Flag matches not played at the home team's primary venue. Requires `usual_venues` from `compute_primary_venues`."""
    primary_venue = try_element_at("usual_venues", "season")
    venue_columns = {
        "usual_venue": primary_venue,
        "is_alternate_venue": flag(col("stadium_name") != primary_venue),
    }
    return matches.withColumns(venue_columns).drop("usual_venues")
