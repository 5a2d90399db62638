"""Test file formats and table storage. The malformed values and files are synthetic."""

import datetime
import json
import re
import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import collect_as_dict, frame, raw_match, session_settings
from turnstile.operators.summaries import create_summary_df
from turnstile.plans.cleaning import clean_matches
from turnstile.plans.collection import ingest_match_csv
from turnstile.sources import files, keyed_table, match_csv
from turnstile.sources.feed_files import read_feed_files
from turnstile.sources.json_arrays import read_json_objects
from turnstile.sources.keyed_table import KeyedTable
from turnstile.sources.match_csv import read_raw_csv
from turnstile.sources.scratch import materialize, materialized
from turnstile.sources.tables import read_table

SCHEMA = "key string, version int, value string"
CSV_HEADER = "row_id,match_id,home_team,away_team"


def test_csv_round_trip_preserves_special_characters(spark, output):
    names = [
        'Oak, "Old"',
        " padded ",
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "back\\slash\\",
        "Cédre",
        "#1",
        '"',
    ]
    rows = [
        raw_match(n, home_team=name, stadium_name=name) for n, name in enumerate(names)
    ]
    output.write_csv("raw", frame(spark, "matches_raw", rows))
    typed_df = ingest_match_csv(spark, output.path("raw"), output.root)
    for column in ("home_team", "stadium_name"):
        assert collect_as_dict(typed_df, "row_id", column) == dict(enumerate(names))


def test_unparseable_csv_values_become_null_and_are_counted(spark, output):
    rows = [
        raw_match(
            1,
            season="2019.0",
            attendance=" 18250 ",
            temperature_max="-1.5",
            precipitation_sum=0.1,
        ),
        raw_match(
            2,
            season="2018/19",
            match_date="TBD",
            attendance="18,250",
            temperature_max=" ",
        ),
        raw_match(
            3,
            season="",
            match_date=None,
            attendance="",
            precipitation_sum=float("nan"),
            stadium_name="",
        ),
    ]
    output.write_csv("raw", frame(spark, "matches_raw", rows))
    assert [
        row[4:] for row in sorted(ingest_match_csv(spark, output.path("raw")).collect())
    ] == [
        (None, 2019, datetime.date(2023, 5, 6), 18250.0, -1.5, 0.1, 0),
        (None, None, None, None, None, None, 4),
        (None, None, None, None, None, None, 0),
    ]


@pytest.mark.parametrize("multi_line", [True, False])
def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text(
        "\ufeffrow_id,match_id,home_team,away_team,home_goals\n0,m,Alder,Birch,two\n"
    )
    lines = "".join(f"x,Birch,Alder,m,{number},{number}\n" for number in range(1, 500))
    (tmp_path / "b.csv").write_text(
        "note,away_team,home_team,match_id,home_goals,row_id\n" + lines
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        raw_df = read_raw_csv(spark, str(tmp_path), multi_line)
    actual = sorted(
        raw_df.select(
            "row_id", "home_team", "away_team", "home_goals", "season"
        ).collect()
    )
    assert actual == [
        (number, "Alder", "Birch", number or None, None) for number in range(500)
    ]


def test_rejects_csv_file_without_header(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("1,m,Alder,Birch\n")
    with pytest.raises(ValueError, match="bare.csv needs a header"):
        read_raw_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "start",
    [
        "Season 2023\n" + CSV_HEADER,
        "old_" + CSV_HEADER,
        CSV_HEADER + ",note" * (match_csv.MAX_COLUMNS - 4),
    ],
    ids=["title first", "similar name", "too wide"],
)
def test_rejects_csv_input_if_any_file_has_invalid_header(spark, tmp_path, start):
    (tmp_path / "fit.csv").write_text(f"{CSV_HEADER}\n1,m,Alder,Birch\n")
    (tmp_path / "unfit.csv").write_text(f"{start}\n2,n,Alder,Birch\n")
    with pytest.raises(ValueError, match="unfit.csv needs a header"):
        read_raw_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", [True, False])
def test_every_csv_record_after_header_produces_a_row(spark, tmp_path, multi_line):
    (tmp_path / "empty.csv").touch()
    assert read_raw_csv(spark, str(tmp_path), multi_line).isEmpty()
    (tmp_path / "only-header.csv").write_text(f"season,{CSV_HEADER}\n")
    records = [
        f" {CSV_HEADER}",
        "1,m,Alder,Birch",
        "1,m,Alder,Birch,more",
        "2",
        ",,,",
        CSV_HEADER,
    ]
    (tmp_path / "odd.csv").write_text("\n".join(records))
    raw_df = read_raw_csv(spark, str(tmp_path), multi_line).select(
        "row_id", "match_id", "season"
    )
    expected = [
        (None, None, None),
        (None, "match_id", None),
        (1, "m", None),
        (1, "m", None),
        (2, None, None),
    ]
    assert raw_df.orderBy("row_id", "match_id").collect() == expected


def test_csv_cells_are_scanned_once_and_unmapped_columns_are_pruned(
    spark, tmp_path, monkeypatch, capsys
):
    def get_scanned_columns(df):
        df.explain("formatted")
        schemas = re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)
        return [re.findall(r"(\w+):", schema) for schema in schemas]

    captured_dfs = {}
    monkeypatch.setattr(
        match_csv,
        "materialize",
        lambda df, name: materialize(captured_dfs.setdefault(name, df), name),
    )
    (tmp_path / "a.csv").write_text(f"note,{CSV_HEADER}\nx,1,m,Alder,Birch\n")
    cell_columns, _ = get_scanned_columns(read_raw_csv(spark, str(tmp_path)))
    assert cell_columns == ["file_path", "line", "cell1", "cell2", "cell3", "cell4"]
    assert get_scanned_columns(captured_dfs["csv-headers"]) == [
        ["file_path", "line", "possible_header"]
    ]


def test_large_json_file_is_read_in_splits_despite_delimiters_in_strings(
    spark, tmp_path
):
    notes = ["plain", "}", '"},{"', "\\", {"goals": [{"minute": 1}, {}]}, "{ ] é"]
    games = [
        {"feed_seq": number, "note": notes[number % 6]} for number in range(3000)
    ] + [{}]
    (tmp_path / "large.json").write_text(
        json.dumps([None, *games, None], indent=1, ensure_ascii=False)
    )
    (tmp_path / "none.json").write_text("[]\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual = [
            json.loads(row.json)
            for row in read_json_objects(spark, str(tmp_path)).collect()
        ]
    assert sorted(actual, key=lambda game: game.get("feed_seq", 3000)) == games


def test_rejects_truncated_json_file(spark, tmp_path):
    (tmp_path / "cut.json").write_text('[{"feed_seq": 1}, {"feed_seq": 23')
    with pytest.raises(ValueError, match="cut.json does not hold one whole JSON array"):
        read_feed_files(spark, str(tmp_path))


def test_current_and_legacy_feed_files_are_normalized_to_one_schema(
    spark, tmp_path, caplog
):
    current_records = [
        {
            "feed_seq": 1,
            "game_id": "g1",
            "date_time_utc": "a",
            "matchday": 3,
            "home_score": 2,
            "away_score": None,
        },
        {"feed_seq": 4, "game_id": "g4", "knockout_game": True, "attendance": 900},
    ]
    (tmp_path / "current.json").write_text(json.dumps(current_records, indent=2))
    (tmp_path / "old-a.json").write_text(
        json.dumps([{"feed_seq": 10, "date": "c", "matchweek": None, "attendance": 5}])
    )
    (tmp_path / "old-b.json").write_text(
        json.dumps([{"feed_seq": 2, "date": "b", "matchweek": 7, "attendance": None}])
    )
    assert sorted(read_feed_files(spark, str(tmp_path)).collect()) == [
        (1, "current", "g1", "a", 3, 2, None, None, 0),
        (2, "old", "asa_00000", "b", 7, 0, 0, None, 0),
        (4, "current", "g4", None, None, None, None, 900, 1),
        (10, "old", "asa_00001", "c", None, 0, 0, 5, 0),
    ]
    assert "The old layout has no playoff flag" in caplog.text


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.split(":")[-1] in file


def test_temporary_folder_rejects_existing_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(uuid, "uuid4", lambda: uuid.UUID(int=0))
    files.TemporaryFolder(spark, str(tmp_path), "twice")
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path), "twice")


def test_materialized_context_deletes_only_its_own_table_on_exit(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with materialized(retained_df.coalesce(1), "numbers") as temp_df:
        [file] = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert not files.exists(spark, file)
    assert retained_df.count() == 3


def test_partially_written_output_is_not_read(output):
    Path(output.path("table")).mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        output.read_table("table")


class TestKeyedTable:
    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_summary_df(spark, values, SCHEMA)

    def test_late_arriving_older_version_does_not_overwrite_newer(
        self, spark, tmp_path, rows
    ):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
        table.upsert(rows(("a", 2, "new"), ("b", None, "old")))
        table.upsert(rows(("a", 1, "old"), ("b", 1, "new")))
        assert collect_as_dict(table.read(), "key", "value") == {"a": "new", "b": "new"}
        assert collect_as_dict(table.read(as_of=0), "key", "value") == {
            "a": "new",
            "b": "old",
        }

    def test_duplicate_commit_is_ignored(self, spark, tmp_path, rows):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.upsert(rows(("a", 1, "first")), commit=0)
        table.upsert(rows(("a", 1, "again")), commit=0)
        assert table.read().collect() == [("a", 1, "first")]

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path, rows):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.upsert(rows(("a", 1, "old")))
        failing_df = materialize(rows(("a", 2, "new")), "rows").withColumn(
            "value", raise_error("key").cast("string")
        )
        with pytest.raises(PySparkException):
            table.replace(failing_df)
        assert table.read().collect() == [("a", 1, "old")]
        table.upsert(rows(("b", 1, "next")))
        assert collect_as_dict(table.read(), "key", "value") == {
            "a": "old",
            "b": "next",
        }

    def test_snapshot_keeps_live_rows_and_supersedes_earlier_deltas(
        self, spark, tmp_path, rows, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 2)
        table = KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], live="value IS NOT NULL"
        )
        for row in [("a", 1, "x"), ("b", 1, "y"), ("a", 2, None), ("c", 1, "z")]:
            table.upsert(rows(row))
        assert collect_as_dict(table.read(), "key", "value") == {"b": "y", "c": "z"}
        assert all("3-snapshot" in file for file in table.read().inputFiles())

    def test_run_deletes_its_own_stale_folders_and_only_lists_others(
        self, spark, tmp_path, rows
    ):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(
            rows(("a", 0, "earlier run"))
        )
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        for version in range(1, 5):
            table.replace(rows(("a", version, "this run")))
        assert sorted(folder.name[0] for folder in (tmp_path / "data").iterdir()) == [
            "0",
            "3",
            "4",
        ]
        assert [Path(folder).name[0] for folder in table.unused_folders()] == ["0"]
        assert table.read(as_of=3).first().version == 3

    def test_single_key_read_and_compaction_touch_only_one_bucket(
        self, spark, tmp_path, rows, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "CHANGES_PER_SNAPSHOT", 1)
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket_by=["key"])
        table.upsert(rows(*((f"k{number}", 0, "old") for number in range(200))))
        initial_files = set(table.read().inputFiles())
        for version in (1, 2):
            table.upsert(rows(("k7", version, "new")))
        result_df = table.read(matching=rows(("k7", None, None)).select("key"))
        assert (result_df.collect(), len(result_df.inputFiles())) == (
            [("k7", 2, "new")],
            1,
        )
        assert (
            len(initial_files),
            len(initial_files - set(table.read().inputFiles())),
            table.read().count(),
        ) == (8, 1, 200)

    def test_filter_on_non_key_column_ignores_superseded_versions(
        self, spark, tmp_path, rows
    ):
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
        table.upsert(rows(("a", 1, "x"), ("b", 1, "x")))
        table.upsert(rows(("a", 2, "y")))
        assert table.read(
            matching=rows((None, None, "x")).select("value")
        ).collect() == [("b", 1, "x")]


def test_large_partition_is_written_as_multiple_csv_files(spark, output):
    output.write_csv("numbers", spark.range(450_000, numPartitions=1))
    lines_per_file = [
        path.read_text().split()
        for path in sorted(Path(output.path("numbers")).glob("*.csv"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in lines_per_file] == [
        ("id", 200_000),
        ("id", 200_000),
        ("id", 50_000),
    ]
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(450_000)
    )
