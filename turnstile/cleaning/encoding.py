"""Label encoding for team names and one-hot encoding for categorical features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat

from turnstile.functions.measures import flag
from turnstile.operators.keyed import join_lookup
from turnstile.operators.numbering import with_row_number
from turnstile.sources.scratch import materialize

UNKNOWN_TEAM_CODE = -1

INDICATOR_PREFIXES = {
    "conference": "conf_",
    "market_size_tier": "tier_",
    "season_stage": "stage_",
}

# Category levels that get an indicator column in the feature table. Hardcoded to keep its schema stable.
CATEGORY_LEVELS = {
    "conference": ("East", "West"),
    "market_size_tier": ("Large", "Medium", "Small"),
    "season_stage": ("Early", "Late", "Mid", "Playoff"),
}


def build_home_team_codes(matches: DataFrame) -> DataFrame:
    """Return the distinct home teams with their integer codes."""
    return with_home_team_codes(matches.select("home_team").distinct())


def with_home_team_codes(home_teams: DataFrame) -> DataFrame:
    """Materialize a table with one row per home team, adding `home_team_enc` as a zero-based index in code point order."""
    return with_row_number(home_teams, ["home_team"], "code").selectExpr(
        "* EXCEPT (code)", "int(code) AS home_team_enc"
    )


def to_away_team_codes(codes: DataFrame) -> DataFrame:
    """Return the home team codes keyed by `away_team`."""
    return codes.selectExpr("home_team AS away_team", "home_team_enc AS away_team_enc")


def with_team_codes(matches: DataFrame) -> DataFrame:
    """Label-encode the home and away teams of materialized matches using one shared mapping."""
    codes = build_home_team_codes(matches)
    encoded_df = join_lookup(
        join_lookup(matches, codes, "home_team"), to_away_team_codes(codes), "away_team"
    )
    return encoded_df.fillna({"away_team_enc": UNKNOWN_TEAM_CODE})


def get_indicator_names(attribute: str) -> list[str]:
    """Return the feature table's indicator column names for an attribute, such as `conf_east`."""
    return [
        INDICATOR_PREFIXES[attribute] + level.lower()
        for level in CATEGORY_LEVELS[attribute]
    ]


def build_indicator_columns(attribute: str, value: Column) -> dict[str, Column]:
    """Build the feature table's indicator columns for an attribute value. Unknown values encode as all zeros."""
    return {
        name: flag(value == level)
        for name, level in zip(
            get_indicator_names(attribute), CATEGORY_LEVELS[attribute]
        )
    }


def one_hot_encode(matches: DataFrame) -> DataFrame:
    """One-hot encode materialized matches in long format, with one row per match and observed category level."""
    stack_args = ", ".join(
        f"'{prefix}', {name}" for name, prefix in INDICATOR_PREFIXES.items()
    )
    unpivoted_df = matches.selectExpr(
        "match_id", f"stack({len(INDICATOR_PREFIXES)}, {stack_args}) AS (prefix, value)"
    )
    levels = materialize(
        unpivoted_df.selectExpr("prefix", "value AS level").dropna().distinct(),
        "levels",
    )
    return unpivoted_df.join(levels, "prefix").select(
        "match_id",
        concat("prefix", "level").alias("indicator"),
        flag(col("value") == col("level")).alias("is_set"),
    )
