"""Prepare the feature table for training: time-based split, imputation and feature selection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from turnstile.cleaning.clean_table import NULLABLE_COLUMNS
from turnstile.modeling import selection
from turnstile.modeling.selection import ImputedColumn, VifResult
from turnstile.modeling.splits import (
    IS_TRAIN,
    LATER,
    TEST,
    TRAIN,
    get_last_complete_season,
    with_split,
)
from turnstile.operators.moments import profile_columns


@dataclass(frozen=True)
class CandidateFeatures:
    """All candidate features, with nulls imputed from training medians and exactly redundant features flagged."""

    rows: DataFrame
    test_season: int | None
    sizes: dict[str, int]
    columns: dict[str, ImputedColumn]
    status: dict[str, str]

    @property
    def fill_values(self) -> dict[str, float]:
        """The training medians of the features that contain nulls or are nullable."""
        return {
            name: column.median
            for name, column in self.columns.items()
            if column.median is not None
        }


@dataclass(frozen=True)
class ModelData(CandidateFeatures):
    """Candidate features also checked for collinearity. Every model uses the `features` columns of `rows`."""

    inflation: list[VifResult]

    @property
    def features(self) -> list[str]:
        """The features that passed every check, in table column order."""
        return [
            result.feature for result in self.inflation if result.dropped_round is None
        ]

    @property
    def spark(self) -> SparkSession:
        """The SparkSession associated with `rows`."""
        return self.rows.sparkSession


def screen_candidates(
    features_df: DataFrame, all_medians: bool = False
) -> CandidateFeatures:
    """Split and impute a materialized feature table. Only nullable columns get a median, unless `all_medians` is set."""
    names = selection.get_candidate_features(features_df)
    test_season = get_last_complete_season(features_df)
    df = with_split(features_df, test_season)
    profiles = profile_columns(df, names, "split")
    split_sizes = dict.fromkeys((TRAIN, TEST, LATER), 0)
    split_sizes |= {
        split: columns[names[0]].values + columns[names[0]].gaps
        for split, columns in profiles.items()
    }

    columns_with_nulls = [
        name
        for name in names
        if any(columns[name].gaps for columns in profiles.values())
    ]
    medians = selection.compute_train_medians(
        df,
        [
            n
            for n in names
            if all_medians or n in (*columns_with_nulls, *NULLABLE_COLUMNS)
        ],
    )
    df = selection.impute_nulls(
        df, {name: medians[name] for name in columns_with_nulls if name in medians}
    )
    columns = {
        name: ImputedColumn.from_profile(
            profiles.get(TRAIN, {}).get(name), medians.get(name)
        )
        for name in names
    }
    return CandidateFeatures(
        df,
        test_season,
        split_sizes,
        columns,
        selection.classify_redundant_features(df.filter(IS_TRAIN), columns),
    )


def prepare(features_df: DataFrame) -> ModelData:
    """Split and impute a materialized feature table, then prune redundant and collinear features."""
    candidates = screen_candidates(features_df)
    retained_columns = {
        name: column
        for name, column in candidates.columns.items()
        if candidates.status[name] == selection.KEPT
    }
    vif_results = []
    if retained_columns:
        correlations = selection.compute_correlation_matrix(
            candidates.rows.filter(IS_TRAIN), retained_columns
        )
        vif_results = selection.prune_collinear(list(retained_columns), correlations)
    return ModelData(**vars(candidates), inflation=vif_results)
