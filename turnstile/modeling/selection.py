"""Feature selection, fitted on the training set only.

Spark aggregates the matches into a few statistics per feature and per feature pair. Selection
runs on those statistics, so dropping a feature requires no additional pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, lit

from turnstile.cleaning.clean_table import ID_COLUMNS, LABEL_COLUMN, POST_MATCH_COLUMNS
from turnstile.cleaning.encoding import INDICATOR_PREFIXES
from turnstile.modeling.splits import IS_TRAIN, TRAIN
from turnstile.operators.distributions import compute_medians
from turnstile.operators.moments import (
    compute_gram_matrices,
    compute_means_and_covariance,
)

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")

CONSTANT = "constant"
DUPLICATE = "duplicate"
REFERENCE_LEVEL = "reference_level"
KEPT = "kept"

MAX_VIF = 10.0
INFINITE_VIF_THRESHOLD = 1e10
VIF_TIE_TOLERANCE = 1e-9


class VifResult(NamedTuple):
    """A feature's variance inflation factor (VIF) when dropped, or its final VIF if kept. None means infinite."""

    feature: str
    dropped_round: int | None
    vif: float | None


@dataclass(frozen=True)
class ImputedColumn:
    """Training set statistics for a feature after imputing its nulls with `median`."""

    median: float | None
    imputed_rows: int
    least: float | None
    greatest: float | None
    mean: float

    @classmethod
    def from_profile(cls, profile: Row | None, median: float | None) -> ImputedColumn:
        """Derive the statistics from the pre-imputation profile. Median imputation preserves the min and max."""
        if profile is None:
            return cls(None, 0, None, None, 0.0)
        mean = (profile.total + profile.gaps * (median or 0.0)) / (
            profile.values + profile.gaps
        )
        return cls(median, profile.gaps, profile.least, profile.greatest, mean)

    def resembles(self, other: ImputedColumn) -> bool:
        """Return whether the two columns could be duplicates, based on their min, max and mean."""
        same_range = (self.least, self.greatest) == (other.least, other.greatest)
        return same_range and math.isclose(
            self.mean, other.mean, rel_tol=1e-6, abs_tol=1e-9
        )


def get_candidate_features(df: DataFrame) -> list[str]:
    """Return the numeric column names, excluding IDs, the label and post-match columns."""
    excluded = {*ID_COLUMNS, LABEL_COLUMN, *POST_MATCH_COLUMNS}
    return [
        name
        for name, data_type in df.dtypes
        if data_type in NUMERIC_TYPES and name not in excluded
    ]


def compute_train_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute each feature's exact median on the training set, omitting all-null features."""
    return (
        dict(compute_medians(df.filter(IS_TRAIN), features).collect())
        if features
        else {}
    )


def impute_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls. Unlike `fillna`, this does not truncate a median of 17.5 in an integer column."""
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
    )


def classify_redundant_features(
    train_df: DataFrame, stats: Mapping[str, ImputedColumn]
) -> dict[str, str]:
    """Classify each feature as constant, a duplicate of an earlier feature, a reference level, or kept.

    Exact collinearity is resolved here by rule, because VIF cannot determine which of several perfectly
    collinear features to drop. Only pairs with matching statistics are compared row by row.
    """
    status = {
        name: CONSTANT if column.least == column.greatest else KEPT
        for name, column in stats.items()
    }
    non_constant = [name for name in stats if status[name] == KEPT]
    candidate_pairs = [
        (a, b) for a, b in combinations(non_constant, 2) if stats[a].resembles(stats[b])
    ]
    one_hot_groups = [
        [name for name in non_constant if name.startswith(prefix)]
        for prefix in INDICATOR_PREFIXES.values()
    ]
    one_hot_groups = [group for group in one_hot_groups if len(group) > 1]
    checks = [f"{a} = {b}" for a, b in candidate_pairs] + [
        f"{' + '.join(group)} = 1" for group in one_hot_groups
    ]
    check_results = (
        train_df.selectExpr(*(f"bool_and({check})" for check in checks)).first()
        if checks
        else ()
    )

    for (_, later_feature), is_duplicate in zip(candidate_pairs, check_results):
        if is_duplicate:
            status[later_feature] = DUPLICATE
    for group, sums_to_one in zip(
        one_hot_groups, check_results[len(candidate_pairs) :]
    ):
        levels = [name for name in group if status[name] == KEPT]
        if sums_to_one and len(levels) > 1:
            status[max(levels, key=lambda name: stats[name].mean)] = REFERENCE_LEVEL
    return status


def compute_correlation_matrix(
    train_df: DataFrame, stats: Mapping[str, ImputedColumn]
) -> np.ndarray:
    """Compute the correlation matrix in one pass. Features must be imputed and non-constant."""
    centered_exprs = [
        f"double({name}) - {round(column.mean)}" for name, column in stats.items()
    ]
    _, covariance = compute_means_and_covariance(
        compute_gram_matrices(train_df, centered_exprs, "split")[TRAIN]
    )
    std_devs = np.sqrt(np.diag(covariance))
    return covariance / np.outer(std_devs, std_devs)


def prune_collinear(
    features: Sequence[str], correlations: np.ndarray
) -> list[VifResult]:
    """Iteratively drop the feature with the highest VIF until none exceeds `MAX_VIF`."""
    remaining = list(range(len(features)))
    results = {}
    while True:
        vifs = {
            index: _compute_vif(correlations, index, remaining) for index in remaining
        }
        highest_vif = max(vifs.values(), default=1.0)
        if highest_vif <= MAX_VIF:
            break
        drop_index = min(
            index
            for index in remaining
            if vifs[index] >= highest_vif * (1 - VIF_TIE_TOLERANCE)
        )
        results[drop_index] = (
            len(results) + 1,
            None if math.isinf(highest_vif) else vifs[drop_index],
        )
        remaining.remove(drop_index)
    results |= {index: (None, vif) for index, vif in vifs.items()}
    return [VifResult(name, *results[index]) for index, name in enumerate(features)]


def _compute_vif(
    correlations: np.ndarray, target_index: int, feature_indices: Sequence[int]
) -> float:
    predictors = [index for index in feature_indices if index != target_index]
    target_correlations = correlations[predictors, target_index]
    coefficients = np.linalg.lstsq(
        correlations[np.ix_(predictors, predictors)], target_correlations, rcond=None
    )[0]
    residual_variance = float(1 - coefficients @ target_correlations)
    return (
        1 / residual_variance
        if residual_variance * INFINITE_VIF_THRESHOLD >= 1
        else math.inf
    )
