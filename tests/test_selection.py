"""Test feature selection and the linear models against pandas and NumPy results on the full table."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_plan_sql
from turnstile.modeling import dataset, selection, splits
from turnstile.operators.summaries import create_summary_df
from turnstile.sources.scratch import materialize


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def local(data_dir):
    """Return the feature table with each match's split assignment, computed without Spark."""
    split = run_plan_sql("time_split", data_dir).select(["match_id", "split"])
    return (
        run_plan_sql("export_model_features", data_dir)
        .join(split, "match_id")
        .to_pandas()
        .set_index("match_id")
    )


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return materialize(
        spark.createDataFrame(run_plan_sql("export_model_features", data_dir)),
        "features",
    )


@pytest.fixture(scope="module")
def data(table):
    return dataset.prepare(table)


def impute_medians(pdf, train_pdf, features):
    return pdf[list(features)].astype(float).fillna(train_pdf[list(features)].median())


def predict_least_squares(x_train, y_train, x_test):
    """Return predictions from the minimum-norm least-squares fit on standardized features."""
    x_train = x_train.loc[:, x_train.nunique() > 1]
    mean, std = x_train.mean(), x_train.std()
    weights = np.linalg.lstsq(
        (x_train - mean) / std, y_train - y_train.mean(), rcond=1e-8
    )[0]
    return ((x_test[x_train.columns] - mean) / std) @ weights + y_train.mean()


def compute_mae_and_r2(actual, predicted):
    errors = actual - predicted
    return (
        errors.abs().mean(),
        1 - (errors**2).sum() / ((actual - actual.mean()) ** 2).sum(),
    )


def test_drops_first_of_perfectly_collinear_features():
    independent, a, b = np.random.default_rng(0).normal(size=(3, 200))
    results = selection.prune_collinear(
        ["free", "a", "b", "sum"], np.corrcoef([independent, a, b, a + b])
    )
    assert [result.dropped_round for result in results] == [None, 1, None, None]
    assert results[1].vif is None


def test_single_feature_has_vif_of_one():
    assert selection.prune_collinear(["alone"], np.ones((1, 1))) == [("alone", None, 1)]


@pytest.mark.parametrize(
    ("flags", "expected", "was_repaired"),
    [([0, 0, 0], [1, 0, 0], True), ([0, 1, 0], [0, 1, 0], False)],
)
def test_playoff_flag_is_repaired_only_if_never_set(
    spark, flags, expected, was_repaired
):
    matches_df = create_summary_df(
        spark, zip("abc", flags), "match_id string, is_playoff int"
    )
    vendor_df = create_summary_df(
        spark, [("a", True), ("b", None)], "match_id string, knockout_game boolean"
    )
    repaired = (
        splits.repair_playoff_flag(matches_df, vendor_df).orderBy("match_id").collect()
    )
    assert repaired == [
        (match_id, flag, was_repaired) for match_id, flag in zip("abc", expected)
    ]
