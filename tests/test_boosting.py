"""Tests for boosted trees, prediction intervals and explanations, using brute-force references and held-out data."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import expr

from tests.support import collect_as_dict
from turnstile.modeling import boosting, dataset, histograms
from turnstile.modeling.boosting import FitSpec, fit_ensembles
from turnstile.modeling.settings import DEFAULT_SETTINGS, BoostingSettings
from turnstile.modeling.splits import IS_TRAIN, with_folds
from turnstile.modeling.trees import NO_SPLIT, SplitBitmaps, TreeEnsemble, add_looked_up
from turnstile.plans import modeling
from turnstile.sources.scratch import materialize

SMALL_SETTINGS = BoostingSettings(learning_rate=0.1, max_depth=3, n_trees=40)
NO_SUBSAMPLING_SETTINGS = replace(SMALL_SETTINGS, column_share=1.0, row_share=1.0)


@pytest.fixture(scope="module")
def data(spark):
    """Six synthetic seasons in which attendance is a nonlinear function of the features."""
    rng, n_rows = np.random.default_rng(3), 6000
    capacity = rng.integers(8, 40, n_rows) * 1000.0
    temperature = rng.integers(-5, 36, n_rows)
    is_alternate_venue = (rng.random(n_rows) < 0.25).astype(int)
    season = np.arange(n_rows) // 1000 + 2010
    noise = rng.normal(size=n_rows) * np.where(is_alternate_venue, 0.15, 0.04)
    columns = {
        "match_id": [f"m{i:04d}" for i in range(n_rows)],
        "match_date": np.array([f"{year}-03-01" for year in season], "datetime64[D]")
        + np.arange(n_rows) % 1000 // 4,
        "season": season,
        "is_playoff": np.zeros(n_rows, int),
        "stadium_capacity": capacity,
        "temperature_max": pa.array(temperature, mask=rng.random(n_rows) < 0.02),
        "is_alternate_venue": is_alternate_venue,
        "attendance": capacity
        * (1 - ((temperature - 15) / 30) ** 2)
        * (1 + 0.3 * is_alternate_venue)
        * (1 + noise),
    }
    return dataset.prepare(
        materialize(spark.createDataFrame(pa.table(columns)), "features")
    )


@pytest.fixture(scope="module")
def train(data):
    """The training feature matrix (one row per feature) and the attendance labels."""
    train_pdf = data.rows.where(IS_TRAIN).toPandas()
    return train_pdf[data.features].to_numpy(float).T, train_pdf.attendance.to_numpy()


@pytest.fixture(scope="module")
def model(data):
    return fit(data, SMALL_SETTINGS)


def fit(data, settings, where=IS_TRAIN):
    [ensemble] = fit_ensembles(data.rows, data.features, [FitSpec(where, settings)])
    return ensemble


def brute_force_tree(matrix, residuals, depth):
    """Return one tree's output for each match, using an exhaustive search over all splits of all features."""

    def compute_leaf_values(left_mask):
        return np.where(
            left_mask,
            *(
                (residuals[mask] - residuals.mean()).sum() / (mask.sum() + 1)
                for mask in (left_mask, ~left_mask)
            ),
        )

    candidate_splits = [
        values <= threshold for values in matrix for threshold in np.unique(values)[:-1]
    ]
    if not depth or not candidate_splits:
        return np.zeros(len(residuals))
    left_mask = max(
        candidate_splits,
        key=lambda split: compute_leaf_values(split) @ (residuals - residuals.mean()),
    )
    tree_output = compute_leaf_values(left_mask)
    for mask in (left_mask, ~left_mask):
        tree_output[mask] += brute_force_tree(
            matrix[:, mask], residuals[mask], depth - 1
        )
    return tree_output


def test_non_overlapping_trees_match_exhaustive_search(data, train):
    matrix, labels = train
    expected = np.full(len(labels), labels.mean())
    for _ in range(3):
        expected += 0.5 * brute_force_tree(matrix, labels - expected, 1)
    stump_model = fit(
        data,
        replace(NO_SUBSAMPLING_SETTINGS, learning_rate=0.5, max_depth=1, n_trees=3),
    )
    assert stump_model.predict(matrix) == pytest.approx(expected)

    deep_model = fit(
        data,
        replace(NO_SUBSAMPLING_SETTINGS, learning_rate=1.0, max_depth=4, n_trees=1),
    )
    assert deep_model.predict(matrix) - deep_model.base == pytest.approx(
        brute_force_tree(matrix, labels, 4)
    )


def test_overlapping_trees_fit_as_well_as_sequential_trees(data, train):
    matrix, labels = train
    residuals = labels - labels.mean()
    for _ in range(NO_SUBSAMPLING_SETTINGS.n_trees):
        residuals -= NO_SUBSAMPLING_SETTINGS.learning_rate * brute_force_tree(
            matrix, residuals, NO_SUBSAMPLING_SETTINGS.max_depth
        )
    overlapping_model = fit(data, NO_SUBSAMPLING_SETTINGS)
    assert (
        np.abs(labels - overlapping_model.predict(matrix)).mean()
        < 1.03 * np.abs(residuals).mean()
    )


def test_model_is_independent_of_task_layout_and_batching(
    data, train, model, monkeypatch
):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "TREES_PER_REWRITE", 10)
    monkeypatch.setattr(histograms, "MAX_FAN_IN", 2)
    specs = [
        FitSpec("season = 2010", replace(SMALL_SETTINGS, n_trees=5)),
        FitSpec(IS_TRAIN, SMALL_SETTINGS),
        FitSpec("false", SMALL_SETTINGS),
    ]
    _, batched_model, empty_subset_model = fit_ensembles(
        data.rows, data.features, specs
    )
    assert batched_model.predict(train[0]) == pytest.approx(model.predict(train[0]))
    assert empty_subset_model is None


def test_model_is_unaffected_by_task_retries(data, train, model, monkeypatch):
    sum_residuals = histograms._sum_residuals

    def fail_on_first_attempt(steps, batches):
        yield from sum_residuals(steps, batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    monkeypatch.setattr(histograms, "_sum_residuals", fail_on_first_attempt)
    assert fit(data, SMALL_SETTINGS).predict(train[0]) == pytest.approx(
        model.predict(train[0])
    )


def test_model_is_independent_of_input_partitioning(data):
    jittered_df = data.rows.withColumn(
        "stadium_capacity", expr("stadium_capacity + pmod(xxhash64(match_id), 999)")
    )
    model_a, model_b = (
        fit(
            replace(data, rows=materialize(jittered_df.repartition(n), "rows")),
            SMALL_SETTINGS,
        )
        for n in (1, 7)
    )
    matrix = jittered_df.toPandas()[data.features].to_numpy(float).T
    assert (
        model_a.edges == model_b.edges
        and max(map(len, model_a.edges)) == SMALL_SETTINGS.max_bins - 1
    )
    assert model_a.predict(matrix) == pytest.approx(model_b.predict(matrix))
    assert (
        max(
            map(
                len,
                fit(
                    replace(data, rows=jittered_df),
                    replace(SMALL_SETTINGS, n_trees=2, max_bins=255),
                ).edges,
            )
        )
        == 254
    )


def test_gains_sum_to_squared_error_reduction_with_default_settings(data, train):
    matrix, labels = train
    ensemble = fit(data, DEFAULT_SETTINGS)
    squared_errors = (
        ((labels - prediction) ** 2).sum()
        for prediction in (labels.mean(), ensemble.predict(matrix))
    )
    assert ensemble.gain.sum() == pytest.approx(
        next(squared_errors) - next(squared_errors)
    )


def test_zero_overlap_builds_trees_sequentially(data, train):
    matrix, labels = train
    expected = np.full(len(labels), labels.mean())
    for _ in range(4):
        expected += 0.5 * brute_force_tree(matrix, labels - expected, 2)
    sequential_model = fit(
        data,
        replace(
            NO_SUBSAMPLING_SETTINGS,
            learning_rate=0.5,
            max_depth=2,
            n_trees=4,
            overlap=0,
        ),
    )
    assert sequential_model.predict(matrix) == pytest.approx(expected)


def test_excluded_feature_is_never_split_on(data):
    [ablated_model] = fit_ensembles(
        data.rows,
        data.features,
        [FitSpec(IS_TRAIN, SMALL_SETTINGS, without=("stadium_capacity",))],
    )
    assert ablated_model.importances()["stadium_capacity"] == 0
    assert sum(ablated_model.importances().values()) == pytest.approx(1)


def expected_tree_output(model, tree, background, sample, known_features, node=0):
    """Return a tree's expected output given `known_features`, weighting other splits by the background data."""
    if node >= model.threshold.shape[1]:
        return model.value[tree, node]
    feature = model.split_feature[tree, node]
    last_left_bin = model.threshold[tree, node]
    threshold = (
        math.inf if last_left_bin == NO_SPLIT else model.edges[feature][last_left_bin]
    )
    total = 0.0
    for child, goes_right in enumerate((False, True), start=2 * node + 1):
        mask = (background[feature] > threshold) == goes_right
        weight = (
            (sample[feature] > threshold) == goes_right
            if feature in known_features
            else mask.mean()
        )
        total += weight and weight * expected_tree_output(
            model, tree, background[:, mask], sample, known_features, child
        )
    return total


def test_constant_target_produces_no_splits(data):
    constant_data = replace(
        data, rows=data.rows.selectExpr("* EXCEPT (attendance)", "5000D AS attendance")
    )
    constant_model = fit(constant_data, replace(SMALL_SETTINGS, n_trees=3))
    assert set(constant_model.importances().values()) == {0}
    assert set(
        collect_as_dict(
            data.rows.withColumn("p", constant_model.prediction()), "match_id", "p"
        ).values()
    ) == {5000}


@pytest.mark.parametrize(
    "change",
    [
        {"max_depth": 9},
        {"n_trees": 0},
        {"row_share": 0},
        {"learning_rate": 1.5},
        {"max_bins": 256},
        {"overlap": -1},
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        BoostingSettings(**change)


@pytest.mark.parametrize(
    "plan", [modeling.residual_histogram, modeling.prediction_intervals]
)
def test_diagnostics_skip_split_gain_computation(spark, data, monkeypatch, plan):
    monkeypatch.delattr(boosting, "with_measured_gains")
    monkeypatch.setattr(modeling, "_prepared", lambda spark, data_dir: data)
    assert not plan(spark, "", settings=replace(SMALL_SETTINGS, n_trees=2)).isEmpty()


@pytest.mark.parametrize(
    ("matches", "hash_share", "most_bins"),
    [(1, 1, 64), (30_000, 1, 64), (30_000, 0.01, 255)],
)
def test_accumulated_histograms_match_per_tree_reference(
    matches, hash_share, most_bins
):
    rng = np.random.default_rng(5)
    bin_counts = [most_bins, 20, 3, 2]
    subset_stats = boosting._SubsetStats(
        0, 2 * matches, 0.0, [list(range(n_bins - 1)) for n_bins in bin_counts]
    )
    builder = boosting._EnsembleBuilder(
        FitSpec(settings=replace(SMALL_SETTINGS, max_depth=4, n_trees=60)),
        "abcd",
        subset_stats,
        "residual",
    )
    ensemble, builder._levels = builder.ensemble, np.clip(5 - np.arange(60) // 5, 0, 4)
    ensemble.split_feature[:], ensemble.threshold[:] = (
        rng.integers(high, size=ensemble.threshold.shape) for high in (4, 12)
    )
    ensemble.value[:], bins = (
        rng.normal(size=ensemble.value.shape),
        rng.integers(bin_counts, size=(matches, 4), dtype=np.uint8).T,
    )
    hashes = (np.sort(rng.uniform(-1, 1, matches)) * hash_share * 2.0**63).astype(
        np.int64
    )
    step = builder.next_step()
    residuals = rng.normal(size=matches) * 2000
    accumulator = histograms._HistogramAccumulator(step)
    accumulator.add(hashes, bins, SplitBitmaps(bins), residuals)
    summary_by_tree = {summary["tree"]: summary for summary in accumulator.summaries(0)}

    for tree, level in step.levels.items():
        nodes = next(ensemble.trees(tree, tree + 1).routes(SplitBitmaps(bins), level))
        squared_error = residuals @ residuals
        if plan := step.growing.get(tree):
            sample_mask = sum(
                (low <= hashes) & (hashes <= high) for low, high in plan.hash_ranges
            )
            expected = [
                np.zeros((2**level, bin_counts[feature]), complex)
                for feature in plan.features
            ]
            for cells, feature in zip(expected, plan.features):
                np.add.at(cells, (nodes, bins[feature]), sample_mask * (residuals + 1j))
            cells = np.frombuffer(summary_by_tree[tree]["cells"], complex)
            np.testing.assert_allclose(
                cells, np.hstack(expected).ravel(), rtol=0, atol=1e-3
            )
        residuals = residuals - ensemble.value[tree, 2**level - 1 + nodes]
    assert summary_by_tree[tree]["squared_error"] == pytest.approx(squared_error)


@pytest.mark.parametrize("residual", [0.0, 1e-9, -4096.0, 1e15])
def test_packed_residuals_of_full_block_do_not_overflow_one_cell(residual):
    n_matches = 2**18 - 1
    packed = histograms._PackedResiduals(n_matches)
    packed.hold(np.full(n_matches, residual))
    [cell] = packed.cells(packed.of_match.sum(keepdims=True))
    assert cell.imag == n_matches and cell.real == pytest.approx(
        n_matches * residual, rel=1e-7
    )


def test_examples_are_packed_into_fewer_rows_without_loss(
    data, train, model, monkeypatch
):
    observed_counts = set()

    def record_counts(examples_df, *args, original_grow=boosting._grow_until_rewrite):
        observed_counts.add(
            tuple(
                examples_df.selectExpr(
                    "count(*)", f"sum(length(bins)) / {len(data.features)}"
                ).first()
            )
        )
        original_grow(examples_df, *args)

    monkeypatch.setattr(boosting, "_grow_until_rewrite", record_counts)
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 800)
    assert fit(data, SMALL_SETTINGS).predict(train[0]) == pytest.approx(
        model.predict(train[0])
    )
    [(n_rows, n_examples)] = observed_counts
    assert n_examples == len(train[1]) and n_rows < n_examples / 4


@pytest.mark.parametrize("depth", [1, 8])
def test_tree_pairs_share_one_lookup_without_changing_predictions(depth, monkeypatch):
    rng, lookups = np.random.default_rng(depth), []
    ensemble = TreeEnsemble.unsplit("abcd", [range(7)] * 4, 0.0, 5, depth)
    ensemble.split_feature[:], ensemble.threshold[:] = (
        rng.integers(high, size=ensemble.threshold.shape) for high in (4, 7)
    )
    ensemble.value[:], bitmaps = rng.normal(size=ensemble.value.shape), SplitBitmaps(
        rng.integers(8, size=(4, 20_000), dtype=np.uint8)
    )
    expected = sum(
        values[2**depth - 1 :][leaves]
        for values, leaves in zip(ensemble.value, ensemble.routes(bitmaps, depth))
    )
    monkeypatch.setattr(
        "turnstile.modeling.trees.add_looked_up",
        lambda *args: lookups.append(add_looked_up(*args)),
    )
    np.testing.assert_allclose(ensemble.tree_total(bitmaps), expected, atol=1e-12)
    assert len(lookups) == 3
