"""Tests for the training job on held-out seasons and for forecasts from its saved artifacts."""

import re
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import odd_league
from tests.support import (
    FAST_BOOSTING_SETTINGS,
    collect_as_dict,
    append_rows,
    raw_match,
    run_plan_sql,
    write_tables,
)
from turnstile.plans import inputs, modeling
from turnstile.session import run_concurrently

REQUEST_TABLES = ("forecast_requests", "clubs", "rivalries", "matches_raw")


@pytest.fixture(scope="module")
def request_dir(medium_dir, tmp_path_factory):
    """A data directory with one file of sample requests and two identical files of edge-case requests with other IDs."""
    sample_tables = {
        name: pq.read_table(Path(medium_dir) / f"{name}.parquet").to_pylist()
        for name in REQUEST_TABLES
    }
    data_dir = write_tables(tmp_path_factory.mktemp("requests"), **sample_tables)
    edge_case_requests = [
        row | {"request_id": -1 - row["request_id"]}
        for row in odd_league.make_tables()["forecast_requests"]
    ]
    for _ in range(2):
        append_rows(data_dir, "forecast_requests", edge_case_requests)
    return data_dir


def test_diagnostics_are_consistent_with_forecasts(spark, odd_dir, output, monkeypatch):
    features_df = inputs.stored_features(spark, odd_dir)
    monkeypatch.setattr(inputs, "stored_features", lambda *_: features_df)
    forecasts = (
        modeling.boosted_forecast(spark, odd_dir, FAST_BOOSTING_SETTINGS)
        .toPandas()
        .set_index("match_id")
    )
    split = run_plan_sql("time_split", odd_dir).to_pandas().set_index("match_id").split
    assert forecasts.split.to_dict() == split[split != "train"].to_dict()
    test_forecasts = forecasts[forecasts.split == "test"]

    histogram = modeling.residual_histogram(
        spark, odd_dir, output.root, FAST_BOOSTING_SETTINGS
    ).toPandas()
    assert list(histogram.matches) == list(
        test_forecasts.residual.value_counts(bins=40, sort=False)
    )
    assert (
        output.read_table(modeling.RESIDUALS).count()
        == histogram.n_test[0]
        == len(test_forecasts)
    )

    segment_errors = (
        modeling.error_by_segment(spark, odd_dir, FAST_BOOSTING_SETTINGS)
        .where("split = 'test'")
        .toPandas()
    )
    assert segment_errors.mae @ segment_errors.matches == pytest.approx(
        test_forecasts.residual.abs().sum()
    )

    full_metrics, ablated_metrics = modeling.away_feature_ablation(
        spark, odd_dir, FAST_BOOSTING_SETTINGS
    ).collect()
    assert (full_metrics.mae, full_metrics.r2_change) == (
        pytest.approx(test_forecasts.residual.abs().mean()),
        0,
    )
    assert ablated_metrics.n_features == full_metrics.n_features - 3

    explanations = modeling.explain_predictions(
        spark, odd_dir, FAST_BOOSTING_SETTINGS
    ).toPandas()
    by_match = explanations.groupby("match_id")
    assert (
        by_match.contribution.sum() + by_match.base_value.first()
    ).to_dict() == pytest.approx(test_forecasts.prediction.to_dict())

    attributions = collect_as_dict(
        modeling.feature_attribution(spark, odd_dir, FAST_BOOSTING_SETTINGS),
        "feature",
        "mean_abs_contribution",
    )
    assert attributions == pytest.approx(
        explanations.contribution.abs().groupby(explanations.feature).mean().to_dict()
    )

    mae_by_model = collect_as_dict(
        modeling.model_comparison(spark, odd_dir, FAST_BOOSTING_SETTINGS).where(
            "split = 'test'"
        ),
        "model",
        "mae",
    )
    linear_mae = (
        modeling.linear_baseline(spark, odd_dir)
        .toPandas()
        .eval("abs(attendance - prediction)")
        .mean()
    )
    naive_mae = run_plan_sql("naive_benchmark", odd_dir)["mae"][0].as_py()
    assert mae_by_model == pytest.approx(
        {"naive": naive_mae, "linear": linear_mae, "boosted": full_metrics.mae}
    )

    intervals = modeling.prediction_intervals(
        spark, odd_dir, FAST_BOOSTING_SETTINGS
    ).toPandas()
    assert sorted(intervals.match_id) == sorted(test_forecasts.index)
    assert list(intervals.is_covered) == list(
        intervals.eval("lower_bound <= attendance <= upper_bound")
    )

    calibration = (
        modeling.interval_calibration(spark, odd_dir, FAST_BOOSTING_SETTINGS)
        .toPandas()
        .set_index("segment")
    )
    matches = features_df.toPandas().set_index("match_id")
    sellout_rates = (
        (matches.attendance_pct >= 0.98)[split == "train"]
        .groupby(matches.home_team)
        .mean()
    )
    intervals = intervals.join(matches[["home_team", "is_alternate_venue"]], "match_id")
    host_segments = intervals.home_team.map(
        sellout_rates.ge(0.5).map({True: "sellout_host", False: "other_host"})
    ).fillna("new_host")
    venue_segments = intervals.is_alternate_venue.map(
        {0: "usual_venue", 1: "alternate_venue"}
    )
    assert set(calibration.index) == {*host_segments, *venue_segments}
    for segment, group in [
        *intervals.groupby(host_segments),
        *intervals.groupby(venue_segments),
    ]:
        coverage_flags = (
            group.eval("attendance < lower_bound"),
            group.is_covered,
            group.eval("attendance > upper_bound"),
        )
        means = [
            series.mean()
            for series in (
                group.attendance,
                *coverage_flags,
                group.upper_bound - group.lower_bound,
            )
        ]
        relative_width_quantiles = group.eval(
            "2 * (upper_bound - lower_bound) / (upper_bound + lower_bound)"
        ).quantile([0.1, 0.9])
        assert list(calibration.loc[segment]) == pytest.approx(
            [len(group), *means, *relative_width_quantiles]
        )


@pytest.mark.parametrize("matches", [0, 2])
def test_diagnostics_are_empty_without_training_data(
    spark, tmp_path, monkeypatch, matches
):
    data_dir = write_tables(
        tmp_path,
        matches_raw=[raw_match(row_id, is_playoff=1) for row_id in range(matches)],
    )
    features_df = inputs.stored_features(spark, data_dir)
    monkeypatch.setattr(inputs, "stored_features", lambda *_: features_df)
    plans = (
        modeling.vif_prune,
        modeling.linear_baseline,
        modeling.walk_forward_backtest,
        modeling.tune_boosted_model,
        modeling.boosted_forecast,
        modeling.prediction_intervals,
        modeling.explain_predictions,
        modeling.feature_attribution,
        modeling.model_comparison,
        modeling.feature_importance_top15,
        modeling.residual_histogram,
        modeling.error_by_segment,
        modeling.interval_calibration,
    )
    results = run_concurrently(
        spark, *(partial(plan, spark, data_dir) for plan in plans)
    )
    assert [result.count() for result in results] == [0] * len(plans)
    assert collect_as_dict(
        modeling.away_feature_ablation(spark, data_dir), "n_test", "mae"
    ) == {matches: None}
    assert {
        row.status
        for row in modeling.prune_redundant_features(spark, data_dir).collect()
    } == {"constant"}
