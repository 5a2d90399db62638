"""Measure the actual reduction in squared error from each split of a trained model.

Trees grown concurrently see the same residuals, so the gains used to select their splits count the
same error several times. One extra pass applies the trees sequentially to measure the true gains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.cleaning.clean_table import LABEL_COLUMN
from turnstile.functions.vectors import to_matrix, assemble_vector
from turnstile.modeling.trees import (
    NO_SPLIT,
    SplitBitmaps,
    TreeEnsemble,
    get_level_slice,
    to_bins,
)


def with_measured_gains(model: TreeEnsemble, df: DataFrame) -> TreeEnsemble:
    """Return a copy of the model whose split gains sum to its trees' reduction in squared error on `df`."""
    sums, counts = _sum_residuals_by_leaf(model, df)
    gain = np.zeros_like(model.gain)
    child_reduction = None
    for level in reversed(range(model.depth + 1)):
        value = model.value[:, get_level_slice(level)]
        reduction = 2 * value * sums - value**2 * counts
        if child_reduction is not None:
            gain[:, get_level_slice(level)] = child_reduction - reduction
        sums, counts, child_reduction = (
            stat[:, 0::2] + stat[:, 1::2] for stat in (sums, counts, reduction)
        )
    return replace(model, gain=np.where(model.threshold == NO_SPLIT, 0.0, gain))


def _sum_residuals_by_leaf(model: TreeEnsemble, df: DataFrame) -> np.ndarray:
    """Return the residual sum and row count per tree and leaf, using the residuals of the preceding trees."""
    n_leaves = 2**model.depth

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, model.n_trees, n_leaves))
        for batch in batches:
            bins = to_bins(model.edges, to_matrix(batch["values"]))
            residuals = batch[LABEL_COLUMN].to_numpy() - model.base
            for tree, route in enumerate(model.routes(SplitBitmaps(bins), model.depth)):
                leaf_indices = route.astype(np.intp)
                sums[tree] += np.bincount(leaf_indices, residuals, n_leaves)
                counts[tree] += np.bincount(leaf_indices, minlength=n_leaves)
                residuals -= model.value[tree, get_level_slice(model.depth)].take(
                    leaf_indices
                )
        yield pa.record_batch(
            {
                "cell": np.arange(sums.size),
                "residual": sums.ravel(),
                "matches": counts.ravel(),
            }
        )

    examples = df.select(LABEL_COLUMN, assemble_vector(model.features).alias("values"))
    partial_sums_df = examples.mapInArrow(
        aggregate_partition, "cell long, residual double, matches double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .sum("residual", "matches")
        .toArrow()
        .sort_by("cell")
    )
    return np.array([column.to_numpy() for column in totals.columns[1:]]).reshape(
        2, model.n_trees, n_leaves
    )
