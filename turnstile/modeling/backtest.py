"""Walk-forward backtesting with one out-of-time evaluation per season.

Fitting each season's model separately would scan the history once per season. Instead, each season is
aggregated into a Gram matrix once, every model is fitted from their cumulative sums, and one more pass
scores all seasons together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, explode, expr, lit

from turnstile.cleaning.clean_table import LABEL_COLUMN
from turnstile.modeling.evaluation import accuracy
from turnstile.operators.distributions import compute_quantiles, value_counts
from turnstile.operators.keyed import join_lookup
from turnstile.operators.moments import (
    profile_columns,
    compute_gram_matrices,
    compute_means_and_covariance,
)
from turnstile.operators.summaries import create_summary_df
from turnstile.session import run_concurrently

# Singular values of the correlation matrix below this fraction of the largest are treated as exact collinearity.
RANK_TOLERANCE = 1e-11

FIT_SCHEMA = """
    season int, n_train bigint, league_mean double, intercept double, weights array<double>, fills array<double>
"""


def run_walk_forward_backtest(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Evaluate each season after the first with models fitted on prior seasons. Expects materialized, unimputed input."""
    models = create_summary_df(
        df.sparkSession, _fit_each_season(df, features), FIT_SCHEMA
    )
    terms = [
        f"weights[{index}] * coalesce({name}, fills[{index}])"
        for index, name in enumerate(features)
    ]
    # The window runs over one aggregated row per home team and season.
    prior_window = (
        Window.partitionBy("home_team")
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    home_team_mean = F.sum(F.sum(LABEL_COLUMN)).over(prior_window) / F.sum(
        count("*")
    ).over(prior_window)
    home_team_means = df.groupBy("home_team", "season").agg(
        home_team_mean.alias("host_mean")
    )
    return (
        join_lookup(df, home_team_means, ["home_team", "season"])
        .join(broadcast(models), "season")
        .withColumn("naive", coalesce("host_mean", "league_mean"))
        .withColumn("linear", expr(" + ".join(["intercept", *terms])))
        .groupBy("season", "n_train")
        .agg(
            count("*").alias("n_test"),
            *accuracy("naive", "naive_"),
            *accuracy("linear", "linear_"),
        )
        .orderBy("season")
    )


def _fit_each_season(df: DataFrame, features: Sequence[str]) -> list[tuple]:
    columns = [*features, LABEL_COLUMN]
    profiles = profile_columns(df, columns, "season")
    seasons = sorted(profiles)
    centers = [
        _rounded_mean([profiles[season][name] for season in seasons])
        for name in columns
    ]
    features_with_nulls = [
        name
        for name in features
        if any(profiles[season][name].gaps for season in seasons)
    ]

    # The imputed median differs per season, so encode nulls as 0 plus a missing indicator and impute them below.
    centered = [
        f"coalesce(double({name}) - {center}, 0)"
        for name, center in zip(columns, centers)
    ]
    gram_matrices, medians = run_concurrently(
        df.sparkSession,
        lambda: compute_gram_matrices(
            df,
            [*centered, *(f"int({name} IS NULL)" for name in features_with_nulls)],
            "season",
        ),
        lambda: _compute_prior_season_medians(df, features_with_nulls, seasons),
    )

    models = []
    for position, season in enumerate(seasons[1:], start=1):
        train_seasons = seasons[:position]
        fill_values = [medians.get((season, name), 0.0) for name in features]
        imputation_matrix = np.eye(
            1 + len(columns), 1 + len(columns) + len(features_with_nulls)
        )
        for indicator_index, index in enumerate(
            map(columns.index, features_with_nulls), start=1 + len(columns)
        ):
            imputation_matrix[1 + index, indicator_index] = (
                fill_values[index] - centers[index]
            )
        imputed_gram = (
            imputation_matrix
            @ sum(gram_matrices[s] for s in train_seasons)
            @ imputation_matrix.T
        )
        means, covariance = compute_means_and_covariance(imputed_gram)
        means += centers
        nonconstant_indices = [
            index
            for index, name in enumerate(features)
            if _has_variance([profiles[s][name] for s in train_seasons])
        ]
        weights = _solve_least_squares(covariance, nonconstant_indices)
        models.append(
            (
                season,
                int(imputed_gram[0, 0]),
                means[-1],
                means[-1] - weights @ means[:-1],
                weights.tolist(),
                fill_values,
            )
        )
    return models


def _compute_prior_season_medians(
    df: DataFrame, features: Sequence[str], seasons: list[int]
) -> Mapping[tuple, float]:
    """Map each (season, feature) to the feature's median over all matches in prior seasons."""
    if not features:
        return {}
    counts = value_counts(df, features, ["season"]).withColumn(
        "tested", explode(lit(seasons))
    )
    counts = (
        counts.filter("season < tested")
        .groupBy("tested", "measure", "value")
        .agg(F.sum("n").alias("n"))
    )
    return {
        (row.tested, row.measure): row.median
        for row in compute_quantiles(counts, {"median": 0.5}, ["tested"]).collect()
    }


def _solve_least_squares(
    covariance: np.ndarray, feature_indices: list[int]
) -> np.ndarray:
    """Solve for the weights that predict the last column, taking the minimum-norm standardized solution if not unique."""
    weights = np.zeros(len(covariance) - 1)
    stddevs = np.sqrt(np.diag(covariance)[feature_indices])
    correlations = covariance[np.ix_(feature_indices, feature_indices)] / np.outer(
        stddevs, stddevs
    )
    standardized = np.linalg.lstsq(
        correlations, covariance[feature_indices, -1] / stddevs, rcond=RANK_TOLERANCE
    )[0]
    weights[feature_indices] = standardized / stddevs
    return weights


def _rounded_mean(profiles: Sequence[Row]) -> int:
    return round(
        sum(profile.total for profile in profiles)
        / max(sum(profile.values for profile in profiles), 1)
    )


def _has_variance(profiles: Sequence[Row]) -> bool:
    return (
        len(
            {
                bound
                for profile in profiles
                for bound in (profile.least, profile.greatest)
            }
            - {None}
        )
        > 1
    )
