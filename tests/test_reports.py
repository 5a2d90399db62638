"""Test the reporting job, the overview built from its output, and the approximate statistics."""

from pathlib import Path

import numpy as np
import pytest

from tests.support import raw_match, run_plan_sql, write_tables
from turnstile.analysis.reports import get_report_builders
from turnstile.plans import exploration, reports
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import OutputFolder
from turnstile.sources.tables import read_table

MONTH_REPORT_SCHEMA = (
    "month int, games_played bigint, avg_attendance bigint, avg_utilization_pct double"
)


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    output = OutputFolder(spark)
    extra_sql = {
        "listed_hosts": """
            WITH hosts AS (SELECT DISTINCT home_team FROM matches)
            SELECT * FROM hosts JOIN teams ON team_name = home_team
        """,
        "misspelled": "SELECT crowd FROM matches",
    }
    statuses = reports.run_named_reports(spark, odd_dir, output.root, extra_sql)
    return output, {row.report_name: row[1:] for row in statuses.collect()}


def test_custom_sql_runs_against_views_and_report_failures_are_isolated(published):
    _, statuses = published
    assert statuses["listed_hosts"][:2] == ("ok", 8)
    assert statuses["misspelled"] == ("failed", None, None)
    assert len(statuses) == 20


@pytest.fixture(scope="module")
def report_inputs(spark, odd_dir):
    clean_df = spark.createDataFrame(run_plan_sql("clean_matches", odd_dir))
    market_df = spark.createDataFrame(run_plan_sql("build_stadium_market", odd_dir))
    return (
        materialize(clean_df, "clean"),
        market_df,
        read_table(spark, odd_dir, "rivalries"),
    )


@pytest.mark.parametrize(
    ("plan", "column", "descending"),
    [
        (reports.attendance_by_team, "avg_attendance", True),
        (reports.attendance_trend_by_year, "season", False),
        (reports.top_10_attended_matches, "attendance", True),
        (reports.top_rivalries, "avg_attendance", True),
        (reports.playoff_vs_regular, "match_type", True),
        (reports.weather_impact, "condition_type", False),
    ],
)
def test_reports_are_sorted(spark, small_dir, plan, column, descending):
    values = [row[column] for row in plan(spark, small_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_top_match_imputes_missing_temperature_from_all_home_team_matches(
    spark, tmp_path
):
    other_matches = [
        raw_match(row_id, temperature_max=str(row_id)) for row_id in range(1, 21)
    ]
    input_dir = write_tables(
        tmp_path, matches_raw=[raw_match(0, attendance="90000"), *other_matches]
    )
    assert reports.top_10_attended_matches(spark, input_dir).first().temp_c == 10.5


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scopes(data_dir):
    matches = run_plan_sql("kept_matches", data_dir).to_pandas()
    return {"all": matches} | {
        str(season): season_pdf for season, season_pdf in matches.groupby("season")
    }


def test_approx_quantiles_are_within_one_percentile(spark, data_dir, scopes):
    estimates = exploration.approx_attendance_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(scopes)
    for scope, percentile, match_count, estimate in estimates:
        attendance = scopes[scope].attendance.to_numpy()
        assert match_count == len(attendance) and estimate in attendance
        assert (
            np.mean(attendance < estimate) * 100 - 1
            <= percentile
            <= np.mean(attendance <= estimate) * 100 + 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, scopes):
    estimates = exploration.approx_distinct_reach(spark, data_dir).collect()
    assert {row.scope for row in estimates} == set(scopes)
    for row in estimates:
        pdf = scopes[row.scope]
        exact = [
            pdf.home_team.nunique(),
            pdf.stadium_name.nunique(),
            len(set(zip(pdf.home_team, pdf.away_team))),
        ]
        assert [row.hosts, row.venues, row.pairings] == pytest.approx(exact, rel=0.05)
