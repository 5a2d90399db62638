"""Test the generic operators against brute-force results on data with a skewed key."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_same_rows, session_settings
from turnstile.operators import distributions, keyed, timeline
from turnstile.operators.distributions import (
    compute_histogram,
    compute_quantiles,
    value_counts,
)
from turnstile.operators.keyed import get_mode_per_key, get_latest_records, semi_join
from turnstile.operators.moments import (
    compute_gram_matrices,
    compute_means_and_covariance,
)
from turnstile.operators.numbering import with_row_number
from turnstile.operators.summaries import collect_bounded, create_summary_df
from turnstile.operators.timeline import (
    ALL_ROWS,
    PRECEDING_ROWS,
    WindowSum,
    Timeline,
    last,
)

PARTITION_KEYS = [(), ("grp",)]


@pytest.fixture(scope="module")
def events():
    """Return (key, day, id, group, value) tuples, skewed toward one key and one day, with interleaved groups."""
    rng = random.Random(1)
    keys = ["hot"] * 8 + ["a", "b"]
    days = [5] * 6 + [1, 9]
    groups = ["x"] * 10 + ["y"] * 5 + ["rare"]
    return [
        (
            rng.choice(keys),
            rng.choice(days),
            n,
            rng.choice(groups),
            rng.choice([None, 1, 5, 20]),
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def event_rows(spark, events):
    return create_summary_df(
        spark, events, "key string, day int, id int, grp string, value int"
    )


@pytest.mark.parametrize("lane_rows", [2, 40, 10_000])
def test_window_sums_are_exact_for_any_bucket_size(events, event_rows, lane_rows):
    specs = [
        WindowSum("value", frame, within)
        for frame in (last(1), last(2), last(4), PRECEDING_ROWS, ALL_ROWS)
        for within in PARTITION_KEYS
    ]
    sums = {f"sum{index}": spec for index, spec in enumerate(specs)}
    result_df = Timeline(event_rows, ["key"], ["day", "id"], lane_rows).with_sums(
        event_rows, sums
    )

    def brute_force_sum(event, spec):
        partition = sorted(
            e
            for e in events
            if e[0] == event[0] and (not spec.within or e[3] == event[3])
        )
        position, (start, end) = partition.index(event), spec.frame
        values = [
            e[4]
            for e in partition[max(position + start, 0) : position + end + 1]
            if e[4] is not None
        ]
        return sum(values) if values else None

    expected = [
        (event[2], *(brute_force_sum(event, spec) for spec in specs))
        for event in events
    ]
    assert sorted(result_df.select("id", *sums).collect()) == expected


def test_hot_key_is_split_into_even_buckets_within_a_single_day(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key", "1 AS day", "id"
    )
    result_df = Timeline(df, ["key"], ["day", "id"], lane_rows=500).with_sums(
        df, {"n": WindowSum("1")}
    )
    [bucket_col] = set(result_df.columns) - {"key", "day", "id", "n"}
    assert (
        result_df.groupBy("key", bucket_col).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_salted_join_does_not_drop_or_duplicate_rows(spark, events, event_rows):
    lookup_df = create_summary_df(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "key string, code int"
    )
    joined_df = Timeline(event_rows, ["key"], ["day", "id"], 40).join(
        event_rows, lookup_df
    )
    assert sorted(joined_df.select("id", "code").collect()) == [
        (e[2], {"hot": 1, "a": 2}.get(e[0])) for e in events
    ]


@pytest.mark.parametrize("lane_rows", [20, 10_000])
def test_quantiles_match_numpy(events, event_rows, monkeypatch, lane_rows):
    monkeypatch.setattr(timeline, "MIN_LANE_ROWS", lane_rows)
    levels = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.75, "greatest": 1.0}
    actual = compute_quantiles(
        value_counts(event_rows, ["id", "value"], ["key"]), levels, ["key"]
    ).collect()
    assert len(actual) == 6
    for row in actual:
        values = [
            e[{"id": 2, "value": 4}[row.measure]] for e in events if e[0] == row.key
        ]
        values = [value for value in values if value is not None]
        assert row.n == len(values)
        assert [row[name] for name in levels] == pytest.approx(
            np.quantile(values, list(levels.values()))
        )


@pytest.mark.parametrize("values", [[0.0, 1.0, 2.0, 2.0, 3.9, 4.0, 8.0], [7.0, 7.0]])
def test_histogram_matches_numpy(spark, values):
    bins = compute_histogram(
        create_summary_df(spark, zip(values), "value double"), "value", 4
    ).collect()
    counts, edges = np.histogram(values, 4)
    assert [(row.lower_edge, row.upper_edge, row.n) for row in bins] == list(
        zip(edges, edges[1:], counts)
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(400_000, numPartitions=5).selectExpr(
        "id", "-id AS rank", "sha1(string(id)) AS padding"
    )
    numbered_df = with_row_number(df, ["rank"], "position", start=1)
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.where("position = 400000 - id").count() == 400_000


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    values = [
        ("k", "b"),
        ("k", "a"),
        ("k", "b"),
        ("k", "a"),
        *[("k", None)] * 3,
        ("none", None),
    ]
    assert get_mode_per_key(
        create_summary_df(spark, values, "key string, v string"), ["key"], "v"
    ).collect() == [("k", "a")]


def test_latest_record_keeps_whole_row_and_treats_null_version_as_oldest(spark):
    versions = [("k", None, 9, "x"), ("k", 1, 1, "y"), ("k", 1, 2, None)]
    df = create_summary_df(spark, versions, "k string, a int, b int, v string")
    assert get_latest_records(df, ["k"], ["a", "b"]).collect() == [("k", 1, 2, None)]


def test_summed_gram_matrices_give_overall_means_and_covariance(events, event_rows):
    means, covariance = compute_means_and_covariance(
        sum(compute_gram_matrices(event_rows, ["day", "id"], "key").values())
    )
    columns = np.array([e[1:3] for e in events]).T
    assert means == pytest.approx(columns.mean(axis=1))
    assert covariance == pytest.approx(np.cov(columns, bias=True))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 seasons"):
        collect_bounded(spark.range(4), 3, "seasons")


@pytest.mark.parametrize("words", [1, keyed.BITMAP_WORDS])
def test_semi_join_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(keyed, "BITMAP_WORDS", words)
    df = spark.range(3000).selectExpr(
        "string(nullif(id % 500, 0)) AS club", "int(id % 2) AS season", "id"
    )
    keys_df = df.where("id % 500 < 100").select("club", "season")
    actual = semi_join(df, keys_df).collect()
    assert sorted(row.id for row in actual) == [
        n for n in range(3000) if 0 < n % 500 < 100
    ]


def test_medians_use_value_counts_only_for_large_groups(spark, monkeypatch):
    input_row_counts = []

    def value_counts_spy(df, *args):
        input_row_counts.append(df.count())
        return value_counts(df, *args)

    monkeypatch.setattr(distributions, "MAX_GATHERED_ROWS", 10)
    monkeypatch.setattr(distributions, "value_counts", value_counts_spy)
    df = spark.range(100).selectExpr(
        "if(id < 30, id % 4, 9) AS club",
        "id * id % 17 AS goals",
        "if(id % 4 = 1, NULL, sqrt(id)) AS warmth",
    )
    actual = (
        distributions.compute_median_columns(df, ["goals", "warmth"], "club")
        .toPandas()
        .set_index("club")
        .sort_index()
    )
    assert actual.to_numpy() == pytest.approx(
        df.toPandas().groupby("club").median().to_numpy(), nan_ok=True
    )
    assert input_row_counts == [70]


def test_batched_value_counts_match_per_condition_counts(spark, monkeypatch):
    edge_case_expr = (
        "get(array(0D, -0D, double('nan'), NULL, double('inf')), int(id % 5)) AS odd"
    )
    df = spark.range(500, numPartitions=2).selectExpr(
        "id", "id % 3 AS few", edge_case_expr
    )
    measures = ["id", "few", "odd"]
    conditions = ["true", "id < 130", "false", "odd = 0"]
    monkeypatch.setattr(distributions, "COUNTED_AT_ONCE", 100)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        counts_df = distributions.value_counts_where(df, measures, conditions)
    for index, condition in enumerate(conditions):
        actual_df = counts_df.where(col("condition") == index).drop("condition")
        assert_same_rows(actual_df, value_counts(df.where(condition), measures))
