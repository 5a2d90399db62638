"""Gradient-boosted trees with squared error loss, trained in few passes over the data.

Spark ML's `GBTRegressor` runs one job per level of each tree of each model: 1,200 passes for one
default model and 160,000 for the tuning grid. Two optimizations reduce that to about 18 and 55.

* Trees grow concurrently. Each pass starts several new trees and adds a level to every unfinished one.
  A tree is fitted to the residuals of the preceding trees at their current depth.
  Trees that start together would all pick the same splits, so each discounts every feature's gain
  as if some of the others had already used it. If the training error still increases, the overlap
  is halved and a warning is logged. `BoostingSettings.overlap` limits or disables the overlap.
* Models share passes and examples. All folds, settings and feature subsets are trained by the same
  jobs, and each fold's binned rows are materialized once, with one residual column per model.

Every pass reads every row. The only state between passes is the materialized examples table and
the trees built so far, so losing an executor only costs its running tasks.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from turnstile.cleaning.clean_table import LABEL_COLUMN
from turnstile.functions.vectors import to_matrix, assemble_vector
from turnstile.modeling import histograms
from turnstile.modeling.gains import with_measured_gains
from turnstile.modeling.histograms import (
    EXAMPLE_KEY_FIELDS,
    FeatureBundles,
    LeafSplits,
    BoostingStep,
    TreePlan,
    pack_bins,
    pack_examples,
)
from turnstile.modeling.settings import DEFAULT_SETTINGS, BoostingSettings
from turnstile.modeling.trees import NO_SPLIT, TreeEnsemble, get_level_slice, to_bins
from turnstile.operators.distributions import compute_bin_edges, value_counts_where
from turnstile.session import run_concurrently, task_count
from turnstile.sources.scratch import materialized

log = logging.getLogger(__name__)

HASH_LIMITS = np.iinfo(np.int64)
MIN_GAIN = 1e-6

# Concurrent trees are considered to overshoot if the squared error exceeds this multiple of its minimum.
OVERSHOOT_FACTOR = 1.25
# Rewrite the stored residuals once a model has this many finished trees that have not been subtracted yet.
TREES_PER_REWRITE = 96

# Every task emits full histograms, so tasks should be large, but not so large that retries are expensive.
MIN_TASK_ROWS, MAX_TASK_ROWS = 8_000, 4_000_000
# Oversubscribe cores so that one model group can run while another is between passes.
SUBSETS_PER_CORE = 2
# Above MIN_TASK_ROWS examples, several are packed into each stored row. This limit keeps Arrow batches small.
MAX_EXAMPLES_PER_ROW = 32


@dataclass(frozen=True)
class FitSpec:
    """A model to fit on the rows matching the SQL condition `where`, excluding the features in `without`.

    Set `gains` to measure the split gains needed for feature importances, at the cost of one extra pass.
    """

    where: str = "true"
    settings: BoostingSettings = DEFAULT_SETTINGS
    without: tuple[str, ...] = ()
    gains: bool = True


class _SubsetStats(NamedTuple):
    """Row count, mean attendance and per-feature bin edges for the rows matching one condition."""

    number: int
    rows: int
    mean: float
    edges: list[list[float]]


def fit_ensembles(
    rows: DataFrame, features: Sequence[str], specs: Sequence[FitSpec]
) -> list[TreeEnsemble | None]:
    """Fit one attendance model per spec on materialized, imputed rows. A spec that selects no rows yields None."""
    subsets = _compute_subset_stats(rows, features, specs)
    models, models_per_subset = {}, Counter()
    for model_id, spec in enumerate(specs):
        if subset := subsets.get((spec.where, spec.settings.max_bins)):
            models[model_id] = _EnsembleBuilder(
                spec, features, subset, f"residual{models_per_subset[subset.number]}"
            )
            models_per_subset[subset.number] += 1
    if unfinished := {
        model_id: model for model_id, model in models.items() if not model.is_done
    }:
        _grow_trees(rows, features, unfinished)

    def finalize_model(model: _EnsembleBuilder | None) -> TreeEnsemble | None:
        if model is None or not model.fit.gains:
            return model and model.ensemble
        return with_measured_gains(model.ensemble, rows.where(model.fit.where))

    return run_concurrently(
        rows.sparkSession,
        *(
            partial(finalize_model, models.get(model_id))
            for model_id in range(len(specs))
        ),
    )


def _grow_trees(
    rows: DataFrame, features: Sequence[str], models: Mapping[int, _EnsembleBuilder]
) -> None:
    # Group models that need the same passes. Each group scans the shared examples independently.
    spark = rows.sparkSession
    model_groups = defaultdict(dict)
    for model_id, model in models.items():
        model_groups[model.fit.settings.max_depth, model.fit.settings.trees_per_pass][
            model_id
        ] = model
    cores = math.ceil(
        spark.sparkContext.defaultParallelism
        / max(1, len(model_groups) / SUBSETS_PER_CORE)
    )
    subset_sizes = {model.subset.number: model.subset.rows for model in models.values()}
    examples_per_row = min(
        MAX_EXAMPLES_PER_ROW, math.ceil(sum(subset_sizes.values()) / MIN_TASK_ROWS)
    )
    examples, tasks = _partition_by_subset(
        _build_binned_examples(rows, features, models, examples_per_row),
        subset_sizes,
        cores,
    )
    finished = {}
    with ExitStack() as stack:
        while True:
            examples = histograms.update_residuals(examples, finished, examples_per_row)
            with stack.pop_all():
                examples = stack.enter_context(materialized(examples, "examples"))
            run_concurrently(
                spark,
                *(
                    partial(_grow_until_rewrite, examples, group, tasks)
                    for group in model_groups.values()
                ),
            )
            if not (
                unfinished := [model for model in models.values() if not model.is_done]
            ):
                return
            finished = {
                (model.subset.number, model.residual): model.take_finished()
                for model in unfinished
            }


def _grow_until_rewrite(
    examples: DataFrame, models: Mapping[int, _EnsembleBuilder], tasks: int
) -> None:
    while not any(model.is_due_for_rewrite for model in models.values()):
        if not (
            steps := {
                model_id: model.next_step()
                for model_id, model in models.items()
                if not model.is_done
            }
        ):
            return
        for splits in histograms.find_best_splits(examples, steps, tasks):
            models[splits.model].deepen(splits)


def _compute_subset_stats(
    rows: DataFrame, features: Sequence[str], specs: Sequence[FitSpec]
) -> dict[tuple[str, int], _SubsetStats]:
    """Compute statistics per (condition, bin count). Separate bin edges keep later matches from leaking into a fold.

    The edges are exact quantiles, so a model does not depend on how its rows are partitioned.
    """
    conditions = sorted({spec.where for spec in specs})
    condition_ids_sql = ", ".join(
        f"if({condition}, {condition_id}, NULL)"
        for condition_id, condition in enumerate(conditions)
    )
    exploded_df = rows.withColumn(
        "condition", expr(f"explode(array({condition_ids_sql}))")
    ).dropna(subset="condition")

    def collect_bin_edges() -> dict[tuple[int, int, str], list[float]]:
        edges = defaultdict(list)
        counts_df = (
            value_counts_where(rows, features, conditions)
            if features and conditions
            else None
        )
        for max_bins in {spec.settings.max_bins for spec in specs} if features else ():
            for condition_id, name, value in sorted(
                compute_bin_edges(counts_df, max_bins, ["condition"]).collect()
            ):
                edges[condition_id, max_bins, name].append(value)
        return edges

    stats_df = exploded_df.groupBy("condition").agg(F.count("*"), avg(LABEL_COLUMN))
    stats, edges = run_concurrently(
        rows.sparkSession, stats_df.collect, collect_bin_edges
    )
    subsets = {}
    for condition_id, count, mean in sorted(stats):
        for max_bins in sorted(
            {
                spec.settings.max_bins
                for spec in specs
                if spec.where == conditions[condition_id]
            }
        ):
            feature_edges = [edges[condition_id, max_bins, name] for name in features]
            subsets[conditions[condition_id], max_bins] = _SubsetStats(
                len(subsets), count, mean, feature_edges
            )
    return subsets


def _build_binned_examples(
    rows: DataFrame,
    features: Sequence[str],
    models: Mapping[int, _EnsembleBuilder],
    examples_per_row: int,
) -> DataFrame:
    """Build one binned example per subset and match, shared by all models trained on that subset."""
    subsets = {
        f"in_subset{model.subset.number}": (model.fit.where, model.subset)
        for model in models.values()
    }
    residual_fields = dict.fromkeys(
        sorted({model.residual for model in models.values()}), pa.binary()
    )
    schema = pa.schema(EXAMPLE_KEY_FIELDS | residual_fields)

    def to_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag_column, (_, subset) in subsets.items():
                if subset_batch := batch.filter(batch[flag_column]):
                    columns = {
                        "subset": np.full(len(subset_batch), subset.number, np.int32),
                        "row_hash": subset_batch["row_hash"],
                        "bins": pack_bins(
                            to_bins(subset.edges, to_matrix(subset_batch["values"]))
                        ),
                        **dict.fromkeys(
                            residual_fields,
                            subset_batch[LABEL_COLUMN].to_numpy().astype(float)
                            - subset.mean,
                        ),
                    }
                    yield pack_examples(
                        pa.record_batch(columns).sort_by("row_hash"), examples_per_row
                    )

    flag_columns = [
        expr(condition).alias(name) for name, (condition, _) in subsets.items()
    ]
    data_columns = [
        xxhash64("match_id").alias("row_hash"),
        LABEL_COLUMN,
        assemble_vector(features).alias("values"),
    ]
    return rows.select(*data_columns, *flag_columns).mapInArrow(
        to_examples, from_arrow_schema(schema)
    )


def _partition_by_subset(
    examples: DataFrame, subset_sizes: Mapping[int, int], cores: int
) -> tuple[DataFrame, int]:
    """Repartition so that each subset spans as few partitions as possible. Return the examples and task count."""
    counts = np.array(list(subset_sizes.values()))
    tasks = min(
        task_count(counts.sum(), MAX_TASK_ROWS, cores),
        math.ceil(counts.sum() / MIN_TASK_ROWS),
    )
    tasks_per_subset = (
        counts * tasks / counts.sum()
        if tasks > len(counts)
        else np.ceil(counts / MAX_TASK_ROWS)
    )
    tasks = round(tasks_per_subset.sum())
    partition_ranges = zip(subset_sizes, pairwise(np.cumsum([0, *tasks_per_subset])))
    normalized_hash = "(first_hash / pow(2, 64) + 0.5)"
    when_clauses = " ".join(
        f"WHEN {subset} THEN {start}D + {stop - start}D * {normalized_hash}"
        for subset, (start, stop) in partition_ranges
    )
    partitioned_df = examples.repartitionById(
        tasks, expr(f"int(CASE subset {when_clauses} END)")
    )
    return partitioned_df.sortWithinPartitions("subset", "first_hash"), tasks


def _plan_trees(
    spec: FitSpec, features: Sequence[str], subset: _SubsetStats
) -> list[TreePlan]:
    """Sample each tree's features and rows, and discount its gains by a random rank among trees that start together."""
    allowed_features = [
        index for index, name in enumerate(features) if name not in spec.without
    ]
    bundles = FeatureBundles([len(edges) + 1 for edges in subset.edges])
    rng = np.random.default_rng(spec.settings.seed)
    trees_per_pass = spec.settings.trees_per_pass
    plans = []
    for tree in range(spec.settings.n_trees if allowed_features else 0):
        if tree % trees_per_pass == 0:
            ranks = rng.permuted(
                np.tile(np.arange(trees_per_pass), (len(features), 1)), axis=1
            )
        sampled_features = np.sort(
            rng.permutation(allowed_features)[
                : max(1, int(spec.settings.column_share * len(allowed_features)))
            ]
        )
        # Each use of a split scales its remaining effect by (1 - learning rate), and gain is quadratic in that effect.
        gain_weights = (1 - spec.settings.learning_rate) ** (
            2 * ranks[sampled_features, tree % trees_per_pass]
        )
        plans.append(
            TreePlan(
                sampled_features,
                gain_weights,
                bundles,
                subset.rows,
                _sample_hash_ranges(spec.settings.row_share, rng),
            )
        )
    return plans


def _sample_hash_ranges(
    fraction: float, rng: np.random.Generator
) -> list[tuple[int, int]]:
    """Sample a contiguous fraction of the hash space from a random start. Return two ranges if it wraps around."""
    low = int(rng.integers(HASH_LIMITS.min, HASH_LIMITS.max))
    high = low + int(fraction * 2**HASH_LIMITS.bits) - 1
    return (
        [(low, high)]
        if high <= HASH_LIMITS.max
        else [(low, HASH_LIMITS.max), (HASH_LIMITS.min, high - 2**HASH_LIMITS.bits)]
    )


class _EnsembleBuilder:
    """Training state of one `ensemble`, including the current depth of each tree."""

    def __init__(
        self,
        spec: FitSpec,
        features: Sequence[str],
        subset: _SubsetStats,
        residual: str,
    ) -> None:
        self.fit = spec
        self.subset = subset
        self.residual = residual
        self._depth = spec.settings.max_depth
        self._plans = _plan_trees(spec, features, subset)
        self.ensemble = TreeEnsemble.unsplit(
            features, subset.edges, subset.mean, len(self._plans), self._depth
        )
        self._levels = np.zeros(len(self._plans), int)
        self._subtracted = 0
        self._overlap = (
            self._depth * spec.settings.trees_per_pass if spec.settings.overlap else 1
        )
        self._youngest, self._lowest_error = 0, math.inf

    @property
    def is_done(self) -> bool:
        return self._finished == len(self._levels)

    @property
    def is_due_for_rewrite(self) -> bool:
        """Whether to rewrite the residuals. Once the last tree has started, too few passes remain to justify the cost."""
        return (
            self._finished - self._subtracted >= TREES_PER_REWRITE
            and self._levels[-1] == 0
        )

    @property
    def _finished(self) -> int:
        return int((self._levels == self._depth).sum())

    def next_step(self) -> BoostingStep:
        """Plan the next pass: continue the earliest unfinished trees and start new ones, up to the overlap limit."""
        n_started = int((self._levels > 0).sum())
        stop = min(
            len(self._levels),
            self._finished + self._overlap,
            n_started + math.ceil(self._overlap / self._depth),
        )
        self._youngest = stop - 1
        return BoostingStep(
            subset=self.subset.number,
            residual=self.residual,
            recent=self.ensemble.trees(self._subtracted, stop),
            levels={
                tree: int(self._levels[tree]) for tree in range(self._subtracted, stop)
            },
            growing={tree: self._plans[tree] for tree in range(self._finished, stop)},
        )

    def deepen(self, splits: LeafSplits) -> None:
        """Add a level to one tree. Each child's value is offset from its parent's, which is never updated."""
        ensemble = self.ensemble
        tree = splits.tree
        level = int(self._levels[splits.tree])
        leaves = get_level_slice(level)
        should_split = splits.gain > MIN_GAIN
        ensemble.split_feature[tree, leaves] = splits.feature
        ensemble.threshold[tree, leaves] = np.where(should_split, splits.bin, NO_SPLIT)
        shifts = (
            self.fit.settings.learning_rate
            * should_split
            * [splits.left_shift, splits.right_shift]
        )
        ensemble.value[tree, get_level_slice(level + 1)] = (
            ensemble.value[tree, leaves] + shifts
        ).T.ravel()
        self._levels[tree] += 1
        if tree == self._youngest:
            self._watch_error(splits.squared_error)

    def _watch_error(self, error: float) -> None:
        if error > self._lowest_error * OVERSHOOT_FACTOR and self._overlap > 1:
            self._overlap, self._lowest_error = self._overlap // 2, error
            log.warning(
                "The training error rose, so only %d trees grow at once for %s.",
                self._overlap,
                self.fit,
            )
        self._lowest_error = min(self._lowest_error, error)

    def take_finished(self) -> TreeEnsemble:
        """Return the finished trees not yet subtracted from the stored residuals, and mark them as subtracted."""
        start, self._subtracted = self._subtracted, self._finished
        return self.ensemble.trees(start, self._finished)
