"""Tests for data quality rules, feature leakage and the outputs of the cleaning job."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests import odd_league
from tests.support import assert_same_rows, collect_as_dict, frame, raw_match
from turnstile.cleaning import screening
from turnstile.cleaning.clean_table import (
    InvalidCleanTableError,
    build_clean_table,
    validate_clean_table,
)
from turnstile.modeling.selection import get_candidate_features
from turnstile.operators.summaries import create_summary_df
from turnstile.plans import cleaning
from turnstile.sources.scratch import materialize
from turnstile.sources.tables import read_table

HISTORY_FEATURES = [
    "home_team_form",
    "away_team_quality",
    "away_team_draw",
    "days_since_last_home_match",
]
PRE_DEBUT_OVERRIDES = {"debut_season": 2030}


@pytest.mark.parametrize(
    ("others", "outcome"),
    [
        ([], "kept"),
        ([raw_match(2, **PRE_DEBUT_OVERRIDES)], "unknown_debut"),
        ([raw_match(2, attendance="5", **PRE_DEBUT_OVERRIDES)], "kept"),
        ([raw_match(2, match_id="m0001", **PRE_DEBUT_OVERRIDES)], "kept"),
        (
            [
                raw_match(2, match_id="m0001", **PRE_DEBUT_OVERRIDES),
                raw_match(3, **PRE_DEBUT_OVERRIDES),
            ],
            "unknown_debut",
        ),
    ],
)
def test_null_debut_season_is_kept_unless_debut_rule_rejects_another_row(
    spark, others, outcome
):
    raw_df = frame(spark, "matches_raw", [raw_match(1, debut_season=None), *others])
    assert collect_as_dict(screening.screen(raw_df), "row_id", "outcome")[1] == outcome
    assert screening.kept_matches(raw_df).count() == (outcome == "kept")


def test_valid_duplicate_does_not_replace_rejected_first_row(spark):
    raw_df = frame(
        spark,
        "matches_raw",
        [raw_match(2, match_id="m"), raw_match(1, match_id="m", attendance="")],
    )
    assert collect_as_dict(screening.screen(raw_df), "row_id", "outcome") == {
        1: "missing_attendance",
        2: "duplicate_match_id",
    }


def test_history_features_do_not_leak_current_or_future_matches(spark):
    tables = odd_league.make_tables()
    matches_df = materialize(
        screening.kept_matches(frame(spark, "matches_raw", tables["matches_raw"])),
        "matches",
    )
    perturbed_df = matches_df.withColumns(
        {
            "attendance": expr(
                "if(match_date >= '2023-07-04', attendance * 3, attendance)"
            ),
            "home_goals": expr("if(match_date >= '2023-07-04', 9, home_goals)"),
        }
    )
    cutoff_day_df = matches_df.filter("match_date = '2023-07-04'")
    first_match_id = cutoff_day_df.orderBy("match_id").first().match_id
    single_cutoff_match_filter = (
        f"match_date != '2023-07-04' OR match_id = '{first_match_id}'"
    )
    expected_df, actual_df = (
        build_clean_table(
            df.filter(single_cutoff_match_filter), frame(spark, "rivalries", [])
        )
        .filter("match_date <= '2023-07-04'")
        .select("match_id", *HISTORY_FEATURES)
        for df in (matches_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_deduplication_adds_no_archive_scans(spark, scratch_reads):
    duplicate_rows = [raw_match(1)] * 2
    null_id_rows = [raw_match(row_id, match_id=None) for row_id in (2, 3)]
    rows = [
        *duplicate_rows,
        *null_id_rows,
        raw_match(4, **PRE_DEBUT_OVERRIDES),
        raw_match(5, match_id="m0004"),
    ]
    raw_df = materialize(frame(spark, "matches_raw", rows), "archive")
    outcomes = sorted(screening.screen(raw_df).select("row_id", "outcome").collect())
    assert outcomes == [
        *((n, "kept") for n in (1, 1, 2, 3)),
        (4, "before_debut_season"),
        (5, "duplicate_match_id"),
    ]
    assert scratch_reads.count("archive") == 4


def test_invalid_table_does_not_overwrite_existing_empty_outputs(spark, output):
    rivalries_df = frame(spark, "rivalries", [])
    assert cleaning.write_clean_outputs(
        frame(spark, "matches_raw", []), rivalries_df, output
    ).isEmpty()
    invalid_df = frame(
        spark, "matches_raw", [raw_match(1), raw_match(1), raw_match(2, away_team=None)]
    )
    with pytest.raises(
        InvalidCleanTableError, match="^1 gaps in away_team; 1 repeated match ids$"
    ):
        cleaning.write_clean_outputs(invalid_df, rivalries_df, output)
    assert output.read_table(cleaning.FEATURE_TABLE).isEmpty()


@pytest.mark.parametrize(
    ("rows", "fault"),
    [
        ([("a", 1.0, None), ("a", 2.0, 1)], "1 repeated match ids"),
        ([("a", None, None), ("b", float("nan"), 1)], "2 gaps in attendance"),
    ],
)
def test_validation_error_describes_failed_check(spark, rows, fault):
    with pytest.raises(InvalidCleanTableError, match=f"^{fault}$"):
        validate_clean_table(
            create_summary_df(
                spark, rows, "match_id string, attendance double, matchweek int"
            )
        )
