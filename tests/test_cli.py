"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows, run_plan_sql
from turnstile import cli
from turnstile.modeling.settings import BoostingSettings


def test_runs_plan_with_options_and_saves_result(
    spark, small_dir, output, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "screen_matches",
            small_dir,
            "--output-dir",
            output.root,
            "--save-as",
            output.path("result"),
        ]
    )
    assert "outcome" in capsys.readouterr().out
    assert_same_rows(
        output.read_table("result"), run_plan_sql("screen_matches", small_dir)
    )
    assert not output.read_table("quarantine").isEmpty()


def test_reports_missing_table_without_traceback(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    with pytest.raises(SystemExit, match="matches_raw.parquet"):
        cli.main(["attendance_by_team", str(tmp_path)])


def test_help_lists_all_plans():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_plans())


def test_parses_settings_from_json():
    args = cli.build_parser().parse_args(
        ["boosted_forecast", "tables", "--settings", '{"n_trees": 7}']
    )
    assert args.settings == BoostingSettings(n_trees=7)


@pytest.mark.parametrize(
    "words",
    [
        ["attendance_by_team", "tables", "--season", "2024"],
        ["boosted_forecast", "tables", "--settings", '{"max_depth": 0}'],
        ["boosted_forecast", "tables", "--settings", '{"trees": 3}'],
        ["run_named_reports", "tables", "--extra-sql", "no such folder"],
        ["fetch_sources", "tables"],
    ],
)
def test_rejects_invalid_or_missing_options(words):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(words)
