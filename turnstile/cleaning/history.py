"""Window features over a club's earlier matches. Windows exclude the current and later matches to prevent leakage."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from turnstile.operators.timeline import WindowSum, Timeline, last

FORM_WINDOW_MATCHES = 5
DEFAULT_REST_DAYS = 14.0
DEFAULT_WIN_RATE = 0.5
AWAY_DRAW_WINDOW_MATCHES = 10
MIN_AWAY_DRAW_MATCHES = 3
MAX_ATTENDANCE_RATIO = 4.0
DEFAULT_AWAY_DRAW = 1.0

SEASON_PARTITION = ("season",)
CHRONOLOGICAL_ORDER = ("match_date", "match_id")
DATE_AND_HOME_TEAM_ORDER = ("match_date", "home_team", "match_id")
HOME_POINTS_SQL = "CASE sign(zeroifnull(home_goals) - zeroifnull(away_goals)) WHEN 1 THEN 3 WHEN 0 THEN 1 ELSE 0 END"
AWAY_WIN_SQL = "int(zeroifnull(away_goals) > zeroifnull(home_goals))"


class WindowFeature(NamedTuple):
    """Window sums over earlier matches, and the SQL expressions for the columns derived from them."""

    sums: Mapping[str, WindowSum]
    columns: Mapping[str, str]


# The home team's points from its previous five home matches, across seasons.
FORM = WindowFeature(
    {"_points": WindowSum(HOME_POINTS_SQL, last(FORM_WINDOW_MATCHES))},
    {"home_team_form": "coalesce(_points, 0D)"},
)

# Days since the home team's previous home match of the season.
REST_DAYS = WindowFeature(
    {"_last_day": WindowSum("unix_date(match_date)", last(1), SEASON_PARTITION)},
    {
        "days_since_last_home_match": f"coalesce(unix_date(match_date) - _last_day, {DEFAULT_REST_DAYS}D)"
    },
)

# The home team's prior mean attendance, and the capped ratio of this match's attendance to that mean.
ATTENDANCE_RATIO = WindowFeature(
    {"_crowd": WindowSum("attendance"), "_hosted": WindowSum("1")},
    {
        "host_prior_avg": "_crowd / _hosted",
        "crowd_ratio": f"if(_hosted > 0, least(attendance / (_crowd / _hosted), {MAX_ATTENDANCE_RATIO}D), NULL)",
    },
)

# The away team's win rate in its earlier away matches of the season.
AWAY_QUALITY = WindowFeature(
    {
        "_won": WindowSum(
            AWAY_WIN_SQL, within=SEASON_PARTITION, order=CHRONOLOGICAL_ORDER
        ),
        "_played": WindowSum("1", within=SEASON_PARTITION, order=CHRONOLOGICAL_ORDER),
    },
    {"away_team_quality": f"coalesce(_won / _played, {DEFAULT_WIN_RATE}D)"},
)

# The away team's mean attendance ratio over its previous ten away matches, rounded to four decimals.
# A home team's first home match has a null ratio, but still counts toward the ten-row window.
AWAY_DRAW = WindowFeature(
    {
        "_ratios": WindowSum("crowd_ratio", last(AWAY_DRAW_WINDOW_MATCHES)),
        "_rated": WindowSum(
            "int(crowd_ratio IS NOT NULL)", last(AWAY_DRAW_WINDOW_MATCHES)
        ),
    },
    {
        "away_team_draw": f"if(_rated >= {MIN_AWAY_DRAW_MATCHES}, rint(_ratios / _rated * 1e4) / 1e4, {DEFAULT_AWAY_DRAW}D)"
    },
)


def home_matches(matches: DataFrame, row_count: int | None = None) -> Timeline:
    """Build a chronological timeline of materialized matches, partitioned by home team."""
    return Timeline(matches, ["home_team"], CHRONOLOGICAL_ORDER, row_count=row_count)


def away_matches(matches: DataFrame) -> Timeline:
    """Build a chronological timeline of materialized matches, partitioned by away team."""
    return Timeline(matches, ["away_team"], CHRONOLOGICAL_ORDER)


def visits(matches: DataFrame) -> Timeline:
    """Build the timeline for `AWAY_DRAW`: like `away_matches`, but same-day matches are ordered by home team."""
    return Timeline(matches, ["away_team"], DATE_AND_HOME_TEAM_ORDER)


def visiting_days(matches: DataFrame, row_count: int | None = None) -> Timeline:
    """Like `visits`, but split only at date boundaries, so `AWAY_QUALITY` can reuse the same shuffle."""
    return Timeline(
        matches,
        ["away_team"],
        DATE_AND_HOME_TEAM_ORDER,
        cut_by=["match_date"],
        row_count=row_count,
    )


def add(
    matches: DataFrame,
    timeline: Timeline,
    *features: WindowFeature,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add window features over a timeline in a single shuffle. See `Timeline.with_sums` for `source`."""
    sums = {
        name: window_sum
        for feature in features
        for name, window_sum in feature.sums.items()
    }
    columns = [
        f"{sql} AS {name}"
        for feature in features
        for name, sql in feature.columns.items()
    ]
    return timeline.with_sums(matches, sums, source).selectExpr(
        f"* EXCEPT ({', '.join(sums)})", *columns
    )


def with_away_draw(matches: DataFrame) -> DataFrame:
    """Add `AWAY_DRAW` to materialized matches, along with the `ATTENDANCE_RATIO` it depends on."""
    ratios_df = add(matches, home_matches(matches), ATTENDANCE_RATIO)
    return add(ratios_df, visits(matches), AWAY_DRAW, source=ratios_df)
