"""One boosting pass as a Spark job: sum residuals per node and bin, shuffle the sums and select splits.

A histogram cell is a complex number, with the residual sum as its real part and the row count as its
imaginary part. Within a block, both are packed into one integer so that a single scatter-add updates them.

The trees in a pass split the rows in similar ways. Rows that share a node in each of several trees form
a *leaf group* (cohort). Each group is aggregated once, and each tree's histogram is derived from those sums.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from turnstile.modeling.trees import (
    SplitBitmaps,
    TreeEnsemble,
    add_looked_up,
    get_level_slice,
)

MAX_BUNDLE_CELLS = 64
# Shrinks leaf values as if each leaf had this many extra rows with a residual of zero.
LEAF_L2_REGULARIZATION = 1.0
# Above this many tasks, histograms are merged in two stages instead of one.
MAX_FAN_IN = 64
# Approximate number of examples that a task processes per block.
BLOCK_ROWS = 240_000
# Trees share leaf groups while cells * trees stays within this budget; above it, re-aggregating the rows is cheaper.
SHARED_CELLS, SHARED_CELLS_PER_ROW = 8_000, 1.5
# Leaf group sums are reduced this many cells at a time so that they stay in the CPU cache.
CELL_BATCH_SIZE = 1 << 15

# An example is one match in one subset: its hash, its bins and one residual per model trained on the subset.
# To amortize Spark's per-row overhead, each stored row concatenates several examples, starting at `first_hash`.
EXAMPLE_KEY_FIELDS = {
    "subset": pa.int32(),
    "first_hash": pa.int64(),
    "row_hash": pa.binary(),
    "bins": pa.binary(),
}
UNPACK_BATCH_SIZE = 10_000

# A tree's partial histogram (`cells`) over `rows` examples. Once all rows are covered, `splits` replaces `cells`.
TREE_SUMMARY_SCHEMA = pa.schema(
    {
        "model": pa.int32(),
        "tree": pa.int32(),
        "rows": pa.int64(),
        "squared_error": pa.float64(),
        "cells": pa.binary(),
        "splits": pa.binary(),
    }
)


class FeatureBundles:
    """Bundles of low-cardinality features. Each shares a joint histogram, so one scatter-add covers all its features."""

    def __init__(self, bins: Sequence[int]) -> None:
        self.bins = np.array(bins, int)
        self.width = 2 ** math.ceil(math.log2(max([MAX_BUNDLE_CELLS, *bins])))
        self.of_feature, self._strides, self._sizes = (
            np.zeros_like(self.bins),
            np.ones_like(self.bins),
            [1] * len(bins),
        )
        for feature in np.argsort(-self.bins):
            bundle = next(
                index
                for index, size in enumerate(self._sizes)
                if size * bins[feature] <= self.width
            )
            self.of_feature[feature], self._strides[feature] = (
                bundle,
                self._sizes[bundle],
            )
            self._sizes[bundle] *= bins[feature]

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Map each row's per-feature bin indices to one cell index per bundle."""
        cells = np.zeros((self.of_feature.max() + 1, bins.shape[1]), np.uint8)
        for bundle, stride, feature_bins in zip(self.of_feature, self._strides, bins):
            cells[bundle] += feature_bins * np.uint8(stride)
        return cells

    def by_bin(self, histograms: np.ndarray) -> np.ndarray:
        """Marginalize the bundle histograms into per-feature histograms, concatenated for each node."""
        return np.concatenate(
            [
                self._of_feature(histograms, feature)
                for feature in range(len(self.bins))
            ],
            axis=1,
        )

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the `by_bin` columns that belong to the given features."""
        return np.repeat(np.bincount(features, minlength=len(self.bins)) > 0, self.bins)

    def _of_feature(self, histograms: np.ndarray, feature: int) -> np.ndarray:
        bundle = self.of_feature[feature]
        n_bins = self.bins[feature]
        joint = histograms[bundle, :, : self._sizes[bundle]]
        if n_bins == self._sizes[bundle]:
            return joint
        return np.einsum(
            "nobi->nb", joint.reshape(len(joint), -1, n_bins, self._strides[feature])
        )


class TreePlan(NamedTuple):
    """Training plan for one tree: its features, their gain weights, the model's row count and the row sample.

    A row is sampled if its hashed id falls in one of the `hash_ranges`, so sampling is deterministic across task retries.
    """

    features: np.ndarray
    appeal: np.ndarray
    bundles: FeatureBundles
    rows: int
    hash_ranges: Sequence[tuple[int, int]]

    def left_out(self, hashes: np.ndarray) -> list[slice]:
        """Return the slices of out-of-sample rows. `hashes` must be sorted in ascending order."""
        bounds = [0]
        for low, high in sorted(self.hash_ranges):
            bounds += [hashes.searchsorted(low), hashes.searchsorted(high, "right")]
        return [
            slice(start, stop)
            for start, stop in zip(bounds[::2], [*bounds[1::2], len(hashes)])
            if start < stop
        ]


class LeafSplits(NamedTuple):
    """The best split for each leaf of one tree, with each child's offset from the leaf mean.

    `squared_error` is computed on the residuals that the model's most recently started tree is fitted to.
    """

    model: int
    tree: int
    squared_error: float
    feature: np.ndarray
    bin: np.ndarray
    gain: np.ndarray
    left_shift: np.ndarray
    right_shift: np.ndarray


@dataclass(frozen=True)
class BoostingStep:
    """The state of one model that is sent to the tasks of a pass.

    `subset` identifies the model's examples, and `residual` names its residual column.
    `recent` holds the trees not yet subtracted from the stored residuals.
    `levels` maps the index of each of those trees to its current depth.
    """

    subset: int
    residual: str
    recent: TreeEnsemble
    levels: dict[int, int]
    growing: dict[int, TreePlan]


def find_best_splits(
    examples: DataFrame, steps: Mapping[int, BoostingStep], max_tasks: int
) -> list[LeafSplits]:
    """Run one pass over all examples in at most `max_tasks` tasks. Return one entry per growing tree."""
    plans = {
        (model, tree): plan
        for model, step in steps.items()
        for tree, plan in step.growing.items()
    }
    schema = from_arrow_schema(TREE_SUMMARY_SCHEMA)
    merge_summaries = partial(_merge_tree_summaries, plans)
    subsets = {step.subset for step in steps.values()}
    residual_columns = sorted({step.residual for step in steps.values()})
    filtered_df = examples.where(
        f"subset IN ({', '.join(map(str, subsets))})"
    ).selectExpr(*EXAMPLE_KEY_FIELDS, *residual_columns)
    summaries_df = filtered_df.coalesce(max_tasks).mapInArrow(
        partial(_sum_residuals, steps), schema
    )
    if max_tasks > MAX_FAN_IN:
        salted_df = summaries_df.withColumn(
            "relay", floor(spark_partition_id() / math.isqrt(max_tasks))
        )
        summaries_df = salted_df.repartition("model", "tree", "relay").mapInArrow(
            merge_summaries, schema
        )
    final_summaries = (
        summaries_df.repartition("model", "tree")
        .mapInArrow(merge_summaries, schema)
        .collect()
    )
    return [
        LeafSplits(
            row.model,
            row.tree,
            row.squared_error,
            *np.frombuffer(row.splits).reshape(5, -1),
        )
        for row in final_summaries
    ]


def update_residuals(
    examples: DataFrame,
    finished: Mapping[tuple[int, str], TreeEnsemble],
    examples_per_row: int,
) -> DataFrame:
    """Subtract the predictions of `finished` trees, keyed by (subset, residual column), and sort each block by hash."""

    def subtract_predictions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subset, block in _iter_blocks(batches):
            subset_trees = {
                residual: trees
                for (tree_subset, residual), trees in finished.items()
                if tree_subset == subset
            }
            bitmaps = subset_trees and SplitBitmaps(_unpack_bins(block))
            columns = dict(zip(block.column_names, block.columns))
            for residual, trees in subset_trees.items():
                columns[residual] = block[residual].to_numpy() - trees.tree_total(
                    bitmaps
                )
            yield pack_examples(pa.record_batch(columns), examples_per_row)

    return examples.mapInArrow(subtract_predictions, examples.schema)


def pack_examples(examples: pa.RecordBatch, examples_per_row: int) -> pa.RecordBatch:
    """Pack up to `examples_per_row` examples into each row. The input must be from one subset and sorted by hash."""
    bounds = np.append(np.arange(0, len(examples), examples_per_row), len(examples))
    columns = {
        "subset": examples["subset"].take(bounds[:-1]),
        "first_hash": examples["row_hash"].take(bounds[:-1]),
    }
    for name, values in zip(examples.column_names[1:], examples.columns[1:]):
        offsets = pa.py_buffer(
            ((values.offset + bounds) * values.type.byte_width).astype(np.int32)
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(bounds) - 1, [None, offsets, values.buffers()[1]]
        )
    return pa.record_batch(columns)


def pack_bins(bins: np.ndarray) -> pa.Array:
    """Encode a (features, examples) matrix of bin indices as one byte string per example."""
    n_features, n_examples = bins.shape
    packed = pa.py_buffer(bins.T.astype(np.uint8).tobytes())
    return pa.Array.from_buffers(pa.binary(n_features), n_examples, [None, packed])


def _split_by_subset(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into contiguous slices that each belong to one subset."""
    for batch in batches:
        subsets = batch["subset"].to_numpy()
        starts = np.flatnonzero(np.diff(subsets, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(subsets)]):
            yield int(subsets[start]), batch.slice(start, stop - start)


def _unpack_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Decode the output of `pack_examples` into small batches that each belong to one subset."""
    for subset, rows in _split_by_subset(batches):
        buffers = {
            name: _get_values_buffer(rows[name])
            for name in rows.drop_columns(["subset", "first_hash"]).column_names
        }
        n_examples = buffers["row_hash"].size // pa.int64().byte_width
        types = {
            "row_hash": pa.int64(),
            "bins": pa.binary(buffers["bins"].size // n_examples),
        }
        columns = {"subset": np.full(n_examples, subset, np.int32)}
        for name, data in buffers.items():
            columns[name] = pa.Array.from_buffers(
                types.get(name, pa.float64()), n_examples, [None, data]
            )
        for batch in pa.table(columns).to_batches(UNPACK_BATCH_SIZE):
            yield subset, batch


def _get_values_buffer(array: pa.Array) -> pa.Buffer:
    array = array.cast(pa.binary())
    _, offsets, data = array.buffers()
    start, stop = np.frombuffer(offsets, np.int32, len(array) + 1, 4 * array.offset)[
        [0, -1]
    ].tolist()
    return data[start:stop]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each subset's examples in blocks of bounded size, each sorted by hash."""

    def concat_and_sort(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        [block] = pa.Table.from_batches(chunks).combine_chunks().to_batches()
        hashes = block["row_hash"].to_numpy()
        return (
            block
            if (hashes[:-1] <= hashes[1:]).all()
            else block.take(np.argsort(hashes, kind="stable"))
        )

    for subset, subset_batches in groupby(_unpack_examples(batches), itemgetter(0)):
        buffered, n_rows = [], 0
        for _, batch in subset_batches:
            buffered.append(batch)
            if (n_rows := n_rows + len(batch)) >= BLOCK_ROWS:
                yield subset, concat_and_sort(buffered)
                buffered, n_rows = [], 0
        if buffered:
            yield subset, concat_and_sort(buffered)


def _unpack_bins(batch: pa.RecordBatch) -> np.ndarray:
    """Decode the output of `pack_bins` into a (features, examples) matrix."""
    return np.ascontiguousarray(
        np.frombuffer(_get_values_buffer(batch["bins"]), np.uint8)
        .reshape(len(batch), -1)
        .T
    )


class _LeafGroups:
    """The rows of a block, grouped by their node in each of several consecutive `trees`.

    A group id is a mixed-radix number with one digit per tree, the last tree's being the most significant.
    Each digit is the node index, offset by the number of nodes for rows outside that tree's sample.
    """

    def __init__(self, matches: int, cells: int) -> None:
        self.of_match = np.zeros(matches, np.uint16)
        self.trees = []
        self.sampling = set()
        # Entry i holds the cumulative prediction of the first i trees for each group that they define.
        self.predicted = [np.zeros(1)]
        self._unneeded, self._needed = [], 1
        self._room = min(
            (SHARED_CELLS + SHARED_CELLS_PER_ROW * matches) / cells,
            np.iinfo(np.int16).max,
        )

    def divide(
        self,
        tree: int,
        nodes: np.ndarray,
        node_values: np.ndarray,
        out_of_sample: Sequence[slice],
    ) -> bool:
        """Subdivide the groups by another tree's nodes, or return False if aggregating that tree separately is cheaper."""
        n_groups = len(self.predicted[-1])
        has_sampled_rows = sum(span.stop - span.start for span in out_of_sample) < len(
            nodes
        )
        if self.trees and (
            not self.sampling
            or n_groups * len(node_values) * len(self.trees) > self._room
        ):
            return False
        offsets, out_of_sample = nodes * np.uint16(n_groups), (
            out_of_sample if has_sampled_rows else []
        )
        self.of_match += offsets
        for span in out_of_sample:
            self.of_match[span] += n_groups * len(node_values)
        self.trees.append(tree)
        self.sampling |= {tree} if has_sampled_rows else set()
        self.predicted.append(
            np.add.outer(
                [node_values] * (2 if out_of_sample else 1), self.predicted[-1]
            ).ravel()
        )
        self._unneeded = [(span, offsets[span]) for span in out_of_sample]
        self._needed = n_groups * (len(node_values) + bool(out_of_sample))
        return True

    def merged(self) -> tuple[np.ndarray, int]:
        """Return each row's group id and the group count, treating the last tree's out-of-sample rows as one node."""
        group_ids = self.of_match.astype("<i8")
        for span, offsets in self._unneeded:
            group_ids[span] -= offsets
        return group_ids, self._needed


class _PackedResiduals:
    """One integer per row, with the fixed-point residual in the high bits and a count of 1 in the low bits.

    The quantization step is the smallest at which no sum overflows: about 1e-8 of a full block's mean absolute residual.
    """

    def __init__(self, matches: int) -> None:
        self.of_match = np.empty(matches, np.int64)
        self._scaled = np.empty(matches)
        self._count_bits = matches.bit_length()
        self._unit = 1.0

    def hold(self, residuals: np.ndarray) -> None:
        """Quantize and pack the residuals, overwriting the previous values."""
        _, exponent = math.frexp(
            np.abs(residuals, out=self._scaled).sum() + np.finfo(float).eps
        )
        self._unit = 2.0 ** (exponent + self._count_bits - 62)
        self.of_match[:] = np.rint(
            np.multiply(residuals, 1 / self._unit, out=self._scaled), out=self._scaled
        )
        self.of_match <<= self._count_bits
        self.of_match += 1

    def counts(self, sums: np.ndarray) -> np.ndarray:
        """Extract the row count from each packed sum."""
        return (sums & (2**self._count_bits - 1)).astype(float)

    def cells(self, sums: np.ndarray) -> np.ndarray:
        """Decode packed sums into histogram cells."""
        cells = np.empty(sums.shape, complex)
        cells.real, cells.imag = (sums >> self._count_bits) * self._unit, self.counts(
            sums
        )
        return cells


class _HistogramAccumulator:
    """Accumulates one model's squared error and the histograms of its growing trees across blocks."""

    def __init__(self, step: BoostingStep) -> None:
        self._step = step
        self._rows = 0
        self._squared_error = 0.0
        self._bundles = next(iter(step.growing.values())).bundles
        self._oldest = min(step.levels)
        leaf_counts = [2 ** step.levels[tree] for tree in step.growing]
        self._nodes = {
            tree: slice(end - n, end)
            for tree, n, end in zip(step.growing, leaf_counts, np.cumsum(leaf_counts))
        }
        self._histograms = np.zeros(
            (self._bundles.of_feature.max() + 1, sum(leaf_counts), self._bundles.width),
            complex,
        )

    def add(
        self,
        hashes: np.ndarray,
        bins: np.ndarray,
        bitmaps: SplitBitmaps,
        residuals: np.ndarray,
    ) -> None:
        """Add a block of examples, which must be sorted by hash."""
        step = self._step
        cells = self._bundles.cells(bins)
        packed = _PackedResiduals(len(hashes))
        residuals = residuals - step.recent.trees(
            0, min(step.growing) - self._oldest
        ).tree_total(bitmaps)
        groups = _LeafGroups(len(hashes), self._bundles.width)
        for level, level_trees in groupby(step.growing, step.levels.get):
            trees = list(level_trees)
            ensemble = step.recent.trees(
                trees[0] - self._oldest, trees[-1] + 1 - self._oldest
            )
            for tree, nodes, node_values in zip(
                trees,
                ensemble.routes(bitmaps, level),
                ensemble.value[:, get_level_slice(level)],
            ):
                while not groups.divide(
                    tree, nodes, node_values, step.growing[tree].left_out(hashes)
                ):
                    self._add_cohorts(groups, cells, residuals, packed)
                    add_looked_up(residuals, -groups.predicted[-1], groups.of_match)
                    groups = _LeafGroups(len(hashes), self._bundles.width)
        self._add_cohorts(groups, cells, residuals, packed)
        add_looked_up(
            residuals,
            -np.resize(groups.predicted[-2], len(groups.predicted[-1])),
            groups.of_match,
        )
        self._squared_error += float(residuals @ residuals)
        self._rows += len(hashes)

    def summaries(self, model: int) -> Iterator[dict]:
        """Yield one `TREE_SUMMARY_SCHEMA` row per growing tree."""
        feature_histograms = self._bundles.by_bin(self._histograms)
        for tree, plan in self._step.growing.items():
            cells = feature_histograms[self._nodes[tree]].compress(
                self._bundles.columns(plan.features), axis=1
            )
            yield _build_tree_summary(
                model, tree, self._rows, self._squared_error, cells, plan
            )

    def _add_cohorts(
        self,
        groups: _LeafGroups,
        cells: np.ndarray,
        residuals: np.ndarray,
        packed: _PackedResiduals,
    ) -> None:
        """Aggregate residuals by leaf group and update the histograms of the trees that sample rows from this block."""
        if not groups.sampling:
            return
        packed.hold(residuals)
        (scatter_indices, n_groups), width = groups.merged(), self._bundles.width
        scatter_indices *= width
        # The width is a power of two up to 256, so a row's scatter indices differ across bundles only in the lowest byte.
        low_bytes = scatter_indices.view(np.uint8)[:: scatter_indices.itemsize]
        base_offsets = low_bytes.copy()
        bundles_per_batch = max(1, CELL_BATCH_SIZE // (n_groups * width))
        for start in range(0, len(cells), bundles_per_batch):
            bundle_slice = slice(start, start + bundles_per_batch)
            sums = np.zeros((len(cells[bundle_slice]), n_groups * width), np.int64)
            for bundle_sums, bundle_cells in zip(sums, cells[bundle_slice]):
                low_bytes[:] = base_offsets + bundle_cells
                np.add.at(bundle_sums, scatter_indices, packed.of_match)
            self._add_sums(self._histograms[bundle_slice], groups, sums, packed)

    def _add_sums(
        self,
        histograms: np.ndarray,
        groups: _LeafGroups,
        sums: np.ndarray,
        packed: _PackedResiduals,
    ) -> None:
        """Roll up group sums into each tree's histogram, subtracting earlier trees' predictions (constant per group)."""
        for tree, prior_predictions in reversed(
            list(zip(groups.trees, groups.predicted))
        ):
            sums = sums.reshape(
                len(sums), -1, len(prior_predictions), self._bundles.width
            )
            if tree in groups.sampling:
                sampled_sums = sums[:, : 2 ** self._step.levels[tree]]
                cells = packed.cells(np.einsum("bnec->bnc", sampled_sums))
                if tree != groups.trees[0]:
                    cells.real -= prior_predictions @ packed.counts(sampled_sums)
                histograms[:, self._nodes[tree]] += cells
            sums = sums.sum(axis=1)


def _sum_residuals(
    steps: Mapping[int, BoostingStep], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of any size to one summary per growing tree and contiguous run of its subset's examples."""
    for subset, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        accumulators = {
            model: _HistogramAccumulator(step)
            for model, step in steps.items()
            if step.subset == subset
        }
        for _, block in blocks:
            hashes = block["row_hash"].to_numpy()
            bins = _unpack_bins(block)
            bitmaps = SplitBitmaps(bins)
            for model, accumulator in accumulators.items():
                accumulator.add(
                    hashes, bins, bitmaps, block[steps[model].residual].to_numpy()
                )
        for model, accumulator in accumulators.items():
            yield pa.RecordBatch.from_pylist(
                list(accumulator.summaries(model)), TREE_SUMMARY_SCHEMA
            )


def _merge_tree_summaries(
    plans: Mapping[tuple[int, int], TreePlan], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the summaries of each tree in a partition."""
    histograms = defaultdict(complex)
    squared_errors = defaultdict(float)
    row_counts = Counter()
    for batch in batches:
        yield batch.filter(batch["cells"].is_null()).select(
            TREE_SUMMARY_SCHEMA.names
        ).cast(TREE_SUMMARY_SCHEMA)
        for summary in batch.filter(batch["cells"].is_valid()).to_pylist():
            key = summary["model"], summary["tree"]
            histograms[key] += np.frombuffer(summary["cells"], complex)
            squared_errors[key] += summary["squared_error"]
            row_counts[key] += summary["rows"]
    summaries = [
        _build_tree_summary(
            *key, count, squared_errors[key], histograms[key], plans[key]
        )
        for key, count in row_counts.items()
    ]
    yield pa.RecordBatch.from_pylist(summaries, TREE_SUMMARY_SCHEMA)


def _build_tree_summary(
    model: int,
    tree: int,
    rows: int,
    squared_error: float,
    cells: np.ndarray,
    plan: TreePlan,
) -> dict:
    """Build a summary row. As soon as a histogram is complete, replace it with its splits, which are far smaller."""
    payload = (
        {"splits": _find_leaf_splits(cells, plan).tobytes()}
        if rows == plan.rows
        else {"cells": cells.tobytes()}
    )
    return {
        "model": model,
        "tree": tree,
        "rows": rows,
        "squared_error": squared_error,
        **payload,
    }


def _find_leaf_splits(cells: np.ndarray, plan: TreePlan) -> np.ndarray:
    """Find each leaf's split with the largest weighted reduction in squared error. Return the `LeafSplits` arrays."""
    bins = plan.bundles.bins[plan.features]
    bin_to_feature = np.repeat(np.arange(len(bins)), bins)
    cells = cells.reshape(-1, len(bin_to_feature))
    leaf_totals = cells[:, : bins[0]].sum(axis=1, keepdims=True)
    # Each feature's bins sum to the leaf total, so one cumulative sum covers all features.
    left_counts = cells.imag.cumsum(axis=1) - bin_to_feature * leaf_totals.imag
    right_counts = leaf_totals.imag - left_counts
    centered_sums = cells.real - cells.imag * (
        leaf_totals.real / np.maximum(leaf_totals.imag, 1)
    )
    left_sums = centered_sums.cumsum(axis=1) * (left_counts * right_counts > 0)
    left_shift = left_sums / (left_counts + LEAF_L2_REGULARIZATION)
    right_shift = -left_sums / (right_counts + LEAF_L2_REGULARIZATION)
    gain = left_sums * (left_shift - right_shift)
    # Splits that separate the same rows differ only by rounding error; casting to float32 makes them tie.
    best_column = (gain * plan.appeal[bin_to_feature]).astype(np.float32).argmax(axis=1)
    best_index = (np.arange(len(cells)), best_column)
    split_bin = best_column - (bins.cumsum() - bins)[bin_to_feature[best_column]]
    return np.stack(
        [
            plan.features[bin_to_feature[best_column]],
            split_bin,
            gain[best_index],
            left_shift[best_index],
            right_shift[best_index],
        ]
    )
