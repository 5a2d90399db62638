"""Standalone plans for data splits, feature selection, models and diagnostics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from turnstile.cleaning.clean_table import LABEL_COLUMN, POST_MATCH_COLUMNS
from turnstile.modeling import (
    attribution,
    backtest,
    baselines,
    dataset,
    evaluation,
    intervals,
    splits,
    tuning,
)
from turnstile.modeling.boosting import FitSpec, fit_ensembles
from turnstile.modeling.dataset import ModelData
from turnstile.modeling.settings import DEFAULT_SETTINGS, BoostingSettings
from turnstile.modeling.splits import IS_HELD_OUT, IS_LATER, IS_TEST, IS_TRAIN
from turnstile.modeling.trees import TreeEnsemble
from turnstile.operators.distributions import compute_histogram
from turnstile.operators.summaries import create_summary_df
from turnstile.plans import inputs
from turnstile.serving import model_store
from turnstile.session import run_concurrently
from turnstile.sources.scratch import materialize
from turnstile.sources.sinks import OutputFolder

log = logging.getLogger(__name__)

RESIDUALS = "residuals"
RESIDUAL_BINS = 40

FORECAST_SCHEMA = "match_id string, split string, is_alternate_venue int, attendance double, prediction double"
INTERVAL_SCHEMA = "match_id string, attendance double, lower_bound double, upper_bound double, is_covered boolean"
CALIBRATION_SCHEMA = """
    segment string, matches bigint, avg_attendance double, share_below double, coverage double, share_above double,
    mean_width double, relative_width_p10 double, relative_width_p90 double
"""
COMPARISON_SCHEMA = """
    split string, model string, matches bigint, mae double, r2 double, revenue_mae double, mae_reduction_pct double
"""
EXPLANATION_SCHEMA = """
    match_id string, feature string, feature_value double, contribution double, base_value double, prediction double
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each match as train, test (the last complete season) or later (an incomplete season)."""
    return _split_matches(spark, data_dir).select(
        "match_id", "season", "test_season", "split"
    )


def expanding_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training matches to five expanding-window cross-validation folds."""
    train_df = (
        _split_matches(spark, data_dir)
        .filter(IS_TRAIN)
        .select("match_id", "match_date")
    )
    return splits.with_folds(train_df).drop("match_date")


def prune_redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate feature's training median and whether it is constant, duplicated or implied by others."""
    excluded_columns = (
        "match_id",
        "home_team",
        "away_team",
        LABEL_COLUMN,
        *POST_MATCH_COLUMNS,
    )
    candidates = dataset.screen_candidates(
        inputs.stored_features(spark, data_dir, excluded_columns), all_medians=True
    )
    rows = [
        (name, position, stats.median, stats.imputed_rows, candidates.status[name])
        for position, (name, stats) in enumerate(candidates.columns.items(), start=1)
    ]
    schema = "feature string, position int, train_median double, imputed_rows bigint, status string"
    return create_summary_df(spark, rows, schema)


def vif_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remaining feature's variance inflation factor and the round, if any, that dropped it as collinear."""
    return create_summary_df(
        spark,
        _prepared(spark, data_dir).inflation,
        "feature string, dropped_round int, vif double",
    )


def naive_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive baseline (each home team's mean training attendance) on the test season."""
    matches = inputs.materialize_matches(
        spark, data_dir, "season", "match_date", "is_playoff", "home_team", "attendance"
    )
    test_season = splits.get_last_complete_season(matches)
    return baselines.naive_summary(splits.with_split(matches, test_season), test_season)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear baseline's forecast for each match in the test season."""
    forecasts = baselines.linear_forecast(_prepared(spark, data_dir)).select(
        "match_id", "attendance", "prediction"
    )
    log.info("Linear model on the test season: %s", evaluation.score(forecasts))
    return forecasts


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the naive and linear models on each season, training only on earlier seasons."""
    features_df = inputs.stored_features(spark, data_dir)
    return backtest.run_walk_forward_backtest(
        features_df, dataset.prepare(features_df).features
    )


def tune_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[BoostingSettings] = tuning.GRID,
) -> DataFrame:
    """Grid-search the boosting hyperparameters and save the best for a training job that uses the same folder."""
    trials = tuning.search_and_record(
        _prepared(spark, data_dir), OutputFolder(spark, output_dir), grid
    )
    return tuning.trials_frame(spark, trials)


def boosted_forecast(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the boosted model's forecast for each match in the test season and any later incomplete season."""
    data = _prepared(spark, data_dir)
    forecasts, linear_metrics = run_concurrently(
        spark,
        lambda: _predict_held_out(data, settings),
        lambda: evaluation.score(baselines.linear_forecast(data)),
    )
    test_metrics, later_metrics = (
        evaluation.score(forecasts.filter(split)) for split in (IS_TEST, IS_LATER)
    )
    log.info(
        "Boosted model on the test season: %s; on the unfinished season: %s",
        test_metrics,
        later_metrics,
    )
    log.info(
        "Its test error is %s percent below the linear model's.",
        test_metrics.error_reduction_pct(linear_metrics),
    )
    return forecasts.drop("is_alternate_venue")


def prediction_intervals(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each test match's 80% prediction interval and whether it covers the actual attendance."""
    data = _prepared(spark, data_dir)
    [forecaster] = intervals.fit_forecasters(data, [IS_TRAIN], settings, gains=False)
    if forecaster is None:
        return create_summary_df(spark, [], INTERVAL_SCHEMA)
    intervals_df = forecaster.transform(data.rows.filter(IS_TEST))
    intervals_df = materialize(
        intervals_df.select("match_id", "attendance", "lower_bound", "upper_bound"),
        "bands",
    )
    log.info(
        "On the test season the bands cover %s of crowds and are %s wide.",
        *intervals.coverage_and_width(intervals_df),
    )
    return intervals.with_coverage(intervals_df)


def interval_calibration(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the test-season coverage and width of the 80% prediction intervals by venue and home team segment."""
    data = _prepared(spark, data_dir)
    [forecaster] = intervals.fit_forecasters(data, [IS_TRAIN], settings, gains=False)
    if forecaster is None:
        return create_summary_df(spark, [], CALIBRATION_SCHEMA)
    return intervals.calibration_by_segment(
        forecaster.transform(data.rows.filter(IS_TEST)), data.rows.filter(IS_TRAIN)
    )


def explain_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each test-season prediction into additive feature contributions."""
    contributions = _explain_test_predictions(
        _prepared(spark, data_dir), settings, stored=True
    )
    means = attribution.mean_absolute_contributions(contributions)
    log.info(
        "The strongest features are %s; mean absolute contributions: %s",
        list(means)[:3],
        means,
    )
    return contributions


def feature_attribution(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the magnitude and direction of each feature's contribution to test-season predictions."""
    return attribution.summarize(
        _explain_test_predictions(_prepared(spark, data_dir), settings)
    )


def model_comparison(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the attendance and revenue errors of the naive, linear and boosted models on held-out matches."""
    data = _prepared(spark, data_dir)
    if not data.sizes[splits.TRAIN]:
        return create_summary_df(spark, [], COMPARISON_SCHEMA)
    linear_model, boosted_model = run_concurrently(
        spark,
        lambda: baselines.fit_linear(data.rows.filter(IS_TRAIN), data.features),
        lambda: _fit_boosted_model(data, settings),
    )
    scored_df = baselines.naive_forecast(data.rows, IS_HELD_OUT).withColumnRenamed(
        "prediction", "naive"
    )
    scored_df = linear_model.transform(scored_df).withColumns(
        {"linear": col("prediction"), "boosted": boosted_model.prediction()}
    )
    return evaluation.compare_models(scored_df, ["naive", "linear", "boosted"])


def feature_importance_top15(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the most important features of the model in `model_dir`, or of one fitted on all matches if omitted."""
    store = OutputFolder(spark, model_dir)
    if model_dir is None:
        data = _prepared(spark, data_dir)
        [model] = fit_ensembles(data.rows, data.features, [FitSpec()])
        if model is None:
            return attribution.importance_ranking(spark, {})
        model_store.save_forecaster(intervals.Forecaster(model), store)
    return attribution.importance_ranking(
        spark, model_store.load_forecaster(store).model.importances()
    )


def residual_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each test match's attendance, prediction and residual, and return a histogram of the residuals."""
    data = _prepared(spark, data_dir)
    forecasts = (
        _predict_held_out(data, settings)
        .filter(IS_TEST)
        .drop("split", "is_alternate_venue")
    )
    residuals = OutputFolder(spark, output_dir).write_table(RESIDUALS, forecasts)
    bins = compute_histogram(residuals, "residual", RESIDUAL_BINS).withColumnRenamed(
        "n", "matches"
    )
    return bins.withColumn("n_test", lit(data.sizes[splits.TEST]).cast("bigint"))


def error_by_segment(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the boosted model's error at primary and alternate venues."""
    return evaluation.errors_by_venue_kind(
        _predict_held_out(_prepared(spark, data_dir), settings)
    )


def away_feature_ablation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the boosted model with and without the away team features."""
    return attribution.ablate_away_team(_prepared(spark, data_dir), settings)


def _prepared(spark: SparkSession, data_dir: str) -> ModelData:
    return dataset.prepare(inputs.stored_features(spark, data_dir))


def _split_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = inputs.materialize_matches(
        spark, data_dir, "match_id", "season", "match_date", "is_playoff"
    )
    return splits.with_split(matches, splits.get_last_complete_season(matches))


def _fit_boosted_model(
    data: ModelData, settings: BoostingSettings
) -> TreeEnsemble | None:
    return fit_ensembles(
        data.rows, data.features, [FitSpec(IS_TRAIN, settings, gains=False)]
    )[0]


def _explain_test_predictions(
    data: ModelData, settings: BoostingSettings, stored: bool = False
) -> DataFrame:
    model = _fit_boosted_model(data, settings)
    if model is None:
        return create_summary_df(data.spark, [], EXPLANATION_SCHEMA)
    return attribution.explain(
        data.rows.filter(IS_TEST), model, data.rows.filter(IS_TRAIN), stored
    )


def _predict_held_out(data: ModelData, settings: BoostingSettings) -> DataFrame:
    model = _fit_boosted_model(data, settings)
    forecasts = create_summary_df(data.spark, [], FORECAST_SCHEMA)
    if model is not None:
        scored_df = data.rows.filter(IS_HELD_OUT).withColumn(
            "prediction", model.prediction()
        )
        forecasts = materialize(scored_df.select(*forecasts.columns), "forecasts")
    return evaluation.with_residual(forecasts)
