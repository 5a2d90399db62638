"""Test the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import collect_as_dict, frame, raw_match, session_settings
from turnstile.cleaning import screening
from turnstile.operators import moments, timeline
from turnstile.operators.keyed import join_lookup
from turnstile.plans import collection, inputs, modeling, reports
from turnstile.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def stored_columns(monkeypatch):
    """Record the columns of each input table that a plan materializes, keyed by label."""
    columns = {}

    def materialize_spy(df, label, **options):
        columns[label] = set(df.columns)
        return materialize(df, label, **options)

    monkeypatch.setattr(inputs, "materialize", materialize_spy)
    return columns


def test_report_scan_prunes_unused_columns(spark, small_dir, capsys):
    [scan] = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_query_plan(reports.attendance_by_season(spark, small_dir), capsys),
    )
    scanned_columns = {column.partition("#")[0] for column in scan.split(",")}
    assert scanned_columns == {
        "row_id",
        "match_id",
        "season",
        "match_date",
        "home_team",
        "attendance",
        "debut_season",
    }


def test_matches_are_partially_deduplicated_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(inputs.matches(spark, small_dir), capsys)
    assert plan.count("Exchange") == 1
    assert re.search(
        r"Exchange hashpartitioning\(match_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_clean_table_shuffles_matches_twice_when_team_lookups_cannot_be_broadcast(
    spark, medium_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        plan = get_query_plan(inputs.clean(spark, medium_dir), capsys)
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.count("SortMergeJoin") == 3
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_scan) == [
        "away_team",
        "home_team",
    ]


def test_metro_area_matching_avoids_cross_join(spark, small_dir, capsys):
    plan = get_query_plan(collection.match_metro_population(spark, small_dir), capsys)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_skew_join_splits_hot_key_when_lookup_cannot_be_broadcast(spark, capsys):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        df = spark.range(100_000, numPartitions=8).selectExpr(
            "if(id % 4 = 0, id % 1000, -1) AS key", "id"
        )
        joined_df = join_lookup(
            df, df.groupBy("key").agg(F.max("id").alias("last")), "key"
        )
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in get_query_plan(joined_df, capsys)


def test_bucketed_away_teams_are_shuffled_once_in_untuned_session(
    spark, medium_dir, capsys, monkeypatch
):
    monkeypatch.setattr(timeline, "_even_lane_size", lambda spark, total: 100)
    untuned_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.requireAllClusterKeysForCoPartition": "true",
    }
    with session_settings(spark, untuned_conf):
        plan = get_query_plan(inputs.clean(spark, medium_dir), capsys)
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plan[: plan.index("FileScan")]
    ) == ["away_team"]


def test_large_timeline_uses_more_partitions_than_session_default(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_PARTITION_ROWS", 100)
    df = spark.range(2000).selectExpr("id % 500 AS club", "id")
    result_df = timeline.Timeline(df, ["club"], ["id"]).with_sums(
        df, {"earlier": timeline.WindowSum("1")}
    )
    assert result_df.rdd.getNumPartitions() == 20
    assert {row.id: row.earlier for row in result_df.collect()} == {
        n: n // 500 or None for n in range(2000)
    }


def test_wide_table_profiling_uses_whole_stage_codegen(spark, capsys, monkeypatch):
    collected_dfs = []
    monkeypatch.setattr(
        moments,
        "collect_bounded",
        lambda df, *_: collected_dfs.append(df) or df.collect(),
    )
    df = spark.range(4).selectExpr(
        "id % 2 AS half", *(f"nullif(id, 3) + {n} AS c{n}" for n in range(30))
    )
    assert moments.profile_columns(df, df.columns[1:], "half") == {
        0: {f"c{n}": (2, 0, n, n + 2, 2 * n + 2) for n in range(30)},
        1: {f"c{n}": (1, 1, n + 1, n + 1, n + 1) for n in range(30)},
    }
    assert {
        len(re.findall(r"\*\(\d+\) HashAggregate", get_query_plan(agg_df, capsys)))
        for agg_df in collected_dfs
    } == {2}


def test_screening_joins_only_duplicated_matches(spark, monkeypatch):
    joined_row_ids = []

    def mark_first_deliveries_spy(df, original=screening.mark_first_deliveries):
        joined_row_ids.extend(row.row_id for row in df.collect())
        return original(df)

    monkeypatch.setattr(screening, "mark_first_deliveries", mark_first_deliveries_spy)
    raw_df = frame(
        spark,
        "matches_raw",
        [*map(raw_match, range(20)), raw_match(20, match_id="m0003")],
    )
    outcomes = collect_as_dict(screening.screen(raw_df), "row_id", "outcome")
    assert outcomes == dict.fromkeys(range(20), "kept") | {20: "duplicate_match_id"}
    assert sorted(joined_row_ids) == [3, 20]


@pytest.mark.parametrize(("rows", "files"), [(600, 3), (120_000, 6)])
def test_partitioned_write_shuffles_only_to_avoid_small_files(
    spark, output, rows, files
):
    df = spark.range(rows, numPartitions=2).selectExpr("id", "int(id % 3) AS season")
    written_df = output.write_table("numbers", df, partition_by="season")
    assert len(written_df.inputFiles()) == files
    assert written_df.count() == rows and written_df.exceptAll(df).isEmpty()


def test_window_sum_expressions_are_evaluated_after_shuffle(spark, capsys):
    df = spark.range(6).selectExpr("id % 2 AS club", "id")
    result_df = timeline.Timeline(df, ["club"], ["id"]).with_sums(
        df, {"earlier": timeline.WindowSum("id * 77")}
    )
    post_shuffle_plan, _, pre_shuffle_plan = get_query_plan(
        result_df, capsys
    ).partition("Exchange")
    assert "* 77" in post_shuffle_plan and "* 77" not in pre_shuffle_plan
    assert collect_as_dict(result_df, "id", "earlier") == {
        0: None,
        1: None,
        2: 0,
        3: 77,
        4: 154,
        5: 308,
    }


def test_feature_pruning_materializes_only_candidate_features_and_match_date(
    spark, odd_dir, stored_columns
):
    candidates = {
        row.feature
        for row in modeling.prune_redundant_features(spark, odd_dir).collect()
    }
    assert len(candidates) == 34 and stored_columns["features"] == candidates | {
        "match_date"
    }
