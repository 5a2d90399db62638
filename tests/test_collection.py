"""Tests for page parsing, weather request planning and the jobs that update stored tables. All pages are synthetic."""

import datetime
import json
import logging
from pathlib import Path

import pytest

from tests import odd_league
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    append_rows,
    make_feed_row,
    write_tables,
)
from turnstile.operators.summaries import count_by_label
from turnstile.plans import collection


def test_weather_windows_are_anchored_at_first_date(spark, tmp_path):
    dates = {
        n: datetime.date(2024, 1, 1) + datetime.timedelta(n - 1)
        for n in (1, 10, 15, 20, 51, 60)
    }
    games = [
        make_feed_row(n, date_time_utc=f"{dates[d]} 20:00:00 UTC")
        for n, d in enumerate([*dates, 10])
    ]
    club = {
        "team_abbreviation": "A",
        "team_name": "t0",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    requests_df = collection.plan_weather_requests(
        spark, write_tables(tmp_path, game_feed=games, clubs=[club]), today=dates[60]
    )
    expected_windows = [
        (dates[1], dates[10], 2),
        (dates[15], dates[20], 2),
        (dates[51], dates[51], 1),
    ]
    assert sorted(requests_df.collect()) == [
        ("1.000,2.000", *window) for window in expected_windows
    ]


def test_duplicate_club_does_not_duplicate_matches(spark, tmp_path):
    time_zones = {"B": "Asia/Tokyo", "A": "America/Phoenix"}
    clubs = [
        {"team_abbreviation": abbreviation, "team_name": "t0", "time_zone": zone}
        for abbreviation, zone in time_zones.items()
    ]
    matches_df = collection.collect_matches(
        spark, write_tables(tmp_path, game_feed=[make_feed_row(1)], clubs=clubs)
    )
    assert matches_df.select("team_abbreviation", "match_date").collect() == [
        ("A", datetime.date(2024, 5, 4))
    ]


def test_missing_weather_is_logged_and_not_imputed(spark, tmp_path, caplog):
    [match] = collection.collect_matches(
        spark, write_tables(tmp_path, game_feed=[make_feed_row(1)])
    ).collect()
    assert (match.weather_source, match.temperature_max) == ("missing", None)
    assert "Only 0 of 1 matches have weather" in caplog.text


def test_weather_refresh_reuses_persisted_cache(spark, odd_dir, output, tmp_path):
    first_run_table = (
        collection.refresh_weather_cache(spark, odd_dir, output.root)
        .drop("action")
        .toArrow()
    )
    no_weather_dir = write_tables(
        tmp_path / "data",
        **odd_league.make_tables() | {"weather_cache": [], "weather_responses": []},
    )
    second_run_df = collection.refresh_weather_cache(spark, no_weather_dir, output.root)
    assert count_by_label(second_run_df, "action") == {"kept": first_run_table.num_rows}
    assert_same_rows(second_run_df.drop("action"), first_run_table)


def test_missing_or_corrupt_cache_files_are_treated_as_empty(spark, tmp_path):
    assert collection.load_weather_cache(spark, str(tmp_path)).isEmpty()
    append_rows(
        tmp_path,
        "weather_cache",
        [{"shard_id": 1, "payload": json.dumps({"key": {"temperature_max": 3}})}],
    )
    Path(tmp_path, "weather_cache.parquet", "corrupt.parquet").write_text(
        "made up: not a Parquet file"
    )
    assert collection.load_weather_cache(spark, str(tmp_path)).collect() == [
        ("key", 3.0, None, None, 1)
    ]


def test_archive_upsert_is_idempotent(spark, odd_dir, output):
    first_run_table = (
        collection.upsert_match_archive(spark, odd_dir, output.root)
        .drop("action")
        .toArrow()
    )
    second_run_df = collection.upsert_match_archive(spark, odd_dir, output.root)
    assert set(count_by_label(second_run_df, "action")) == {"stale", "untouched"}
    assert_same_rows(second_run_df.drop("action"), first_run_table)


def test_cache_ignores_string_values_that_resemble_json_objects(spark, tmp_path):
    reading = {"temperature_max": 3}
    later_shard = json.dumps(
        {
            "a": "{oops",
            "b": json.dumps(reading),
            'c"\\': {"temperature_max": 4, "note": '\\"}'},
        }
    )
    shards = [json.dumps({"a": reading}), later_shard, '{"a": "\\u007b}"}']
    append_rows(
        tmp_path,
        "weather_cache",
        [{"shard_id": n, "payload": payload} for n, payload in enumerate(shards)],
    )
    cache_df = collection.load_weather_cache(spark, str(tmp_path))
    assert collect_as_dict(cache_df, "weather_key", "temperature_max") == {
        "a": 3,
        'c"\\': 4,
    }


def test_weather_cutoff_defaults_to_current_date(spark, tmp_path):
    dates = [datetime.date.today() + datetime.timedelta(offset) for offset in (-2, 2)]
    feed_rows = [
        make_feed_row(i, date_time_utc=f"{match_date} 18:00:00 UTC")
        for i, match_date in enumerate(dates)
    ]
    club = {
        "team_abbreviation": "A",
        "team_name": "t0",
        "latitude": 1.0,
        "longitude": 2.0,
    }
    uncached_df = collection.uncached_days(
        spark, write_tables(tmp_path, game_feed=feed_rows, clubs=[club])
    )
    assert [row.match_date for row in uncached_df.collect()] == dates[:1]
