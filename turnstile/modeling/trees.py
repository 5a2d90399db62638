"""A fitted regression tree ensemble. Its size depends only on the hyperparameters, not on the data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from turnstile.functions.vectors import to_matrix, assemble_vector

# Leaf and bin indices must fit in one byte.
MAX_DEPTH = 8
MAX_BINS = NO_SPLIT = np.iinfo(np.uint8).max
NODE_ARRAYS = {
    "split_feature": np.int16,
    "threshold": np.uint8,
    "gain": np.float64,
    "value": np.float64,
}
# Trees are traversed in batches of about this many (tree, sample) pairs, so their masks fit in the CPU cache.
ROUTING_BATCH_SIZE = 1 << 17
LOOKUP_BATCH_SIZE = 1 << 14


def get_level_slice(level: int) -> slice:
    """Return the slice of a tree's node arrays for the given level. The root is level 0."""
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def to_bins(edges: Sequence[Sequence[float]], values: np.ndarray) -> np.ndarray:
    """Discretize an (n_features, n_samples) matrix. A value's bin is the number of its feature's edges below it.

    With so few edges, comparing against all of them is faster than a search. NaN is treated as the largest value.
    """
    bins = np.empty(values.shape, np.uint8)
    for feature_edges, feature_values, feature_bins in zip(edges, values, bins):
        edge_col = np.array(feature_edges, float)[:, None]
        for start in range(0, len(feature_values), LOOKUP_BATCH_SIZE):
            batch = slice(start, start + LOOKUP_BATCH_SIZE)
            feature_bins[batch] = len(edge_col) - (
                feature_values[batch] <= edge_col
            ).view(np.uint8).sum(axis=0, dtype=np.uint8)
    return bins


def add_looked_up(totals: np.ndarray, values: np.ndarray, indices: np.ndarray) -> None:
    """Add `values[indices]` to `totals` in place, in batches that fit in the CPU cache."""
    for start in range(0, len(totals), LOOKUP_BATCH_SIZE):
        batch = slice(start, start + LOOKUP_BATCH_SIZE)
        totals[batch] += values.take(indices[batch], mode="wrap")


class SplitBitmaps:
    """One bitmap per candidate split, marking the samples (columns of `bins`) that go to the right child."""

    def __init__(self, bins: np.ndarray) -> None:
        self.matches = bins.shape[1]
        self._last = bins.max(axis=1, initial=0).astype(np.intp)
        self._first = np.cumsum(self._last + 1) - self._last - 1
        self._masks = np.zeros(
            ((self._last + 1).sum(), (self.matches + 7) // 8), np.uint8
        )
        for feature_bins, offset, max_bin in zip(bins, self._first, self._last):
            masks = self._masks[offset : offset + max_bin + 1]
            # Each bit extends the comparison on the lower bits to twice as many thresholds.
            for bit in (1 << shift for shift in range(int(max_bin).bit_length())):
                is_set = np.packbits(feature_bins & bit)
                upper_masks = masks[bit : 2 * bit]
                np.bitwise_and(masks[: len(upper_masks)], is_set, out=upper_masks)
                masks[:bit] |= is_set

    def right(self, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
        """Return a copy of the right-child mask for each given split."""
        return self._masks.take(
            self._first[feature] + np.minimum(threshold, self._last[feature]), axis=0
        )


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row of each array, with their nodes in breadth-first order.

    A sample goes to the right child if its bin for `split_feature` exceeds `threshold`. At unsplit nodes,
    all samples go left. The prediction is `base` plus the leaf `value` from each tree.
    """

    features: tuple[str, ...]
    edges: Sequence[Sequence[float]]
    base: float
    split_feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(
        cls,
        features: Sequence[str],
        edges: Sequence[Sequence[float]],
        base: float,
        n_trees: int,
        depth: int,
    ) -> TreeEnsemble:
        """Create an ensemble that predicts `base`, with arrays preallocated for `n_trees` trees of the given depth."""
        split_shape = (n_trees, 2**depth - 1)
        node_shape = (n_trees, 2 ** (depth + 1) - 1)
        split_arrays = (
            np.zeros(split_shape, np.int16),
            np.full(split_shape, NO_SPLIT, np.uint8),
            np.zeros(split_shape),
        )
        return cls(tuple(features), edges, base, *split_arrays, np.zeros(node_shape))

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> TreeEnsemble:
        """Deserialize an ensemble from the output of `to_document`."""
        arrays = {
            name: np.array(document[name], data_type)
            for name, data_type in NODE_ARRAYS.items()
        }
        return cls(
            tuple(document["features"]), document["edges"], document["base"], **arrays
        )

    def to_document(self) -> dict[str, Any]:
        """Serialize the ensemble to a JSON-compatible dict."""
        arrays = {name: getattr(self, name).tolist() for name in NODE_ARRAYS}
        return {
            "features": self.features,
            "edges": self.edges,
            "base": self.base,
            **arrays,
        }

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.value)

    @property
    def depth(self) -> int:
        """The number of splits between a root and a leaf."""
        return self.threshold.shape[-1].bit_length()

    def trees(self, start: int, stop: int) -> TreeEnsemble:
        """Return an ensemble containing only the trees in `[start, stop)`."""
        return replace(
            self, **{name: getattr(self, name)[start:stop] for name in NODE_ARRAYS}
        )

    def routes(self, bitmaps: SplitBitmaps, depth: int) -> Iterator[np.ndarray]:
        """Yield, for each tree, the node each sample reaches at `depth`, indexed from the left of that level."""
        batch_size = max(1, ROUTING_BATCH_SIZE // max(1, bitmaps.matches))
        for start in range(0, self.n_trees, batch_size):
            features, thresholds = (
                array[start : start + batch_size]
                for array in (self.split_feature, self.threshold)
            )
            nodes = np.zeros((len(features), bitmaps.matches), np.uint8)
            masks = np.full((len(features), 1, 1), 0xFF, np.uint8)
            for level in range(depth):
                right_masks = bitmaps.right(
                    features[:, get_level_slice(level)],
                    thresholds[:, get_level_slice(level)],
                )
                right_masks &= masks
                nodes += nodes
                nodes += np.unpackbits(
                    np.bitwise_or.reduce(right_masks, axis=1),
                    axis=1,
                    count=bitmaps.matches,
                )
                if level + 1 < depth:
                    parent_masks = masks
                    masks = np.empty(
                        (len(nodes), 2 ** (level + 1), right_masks.shape[2]), np.uint8
                    )
                    np.bitwise_xor(parent_masks, right_masks, out=masks[:, 0::2])
                    masks[:, 1::2] = right_masks
            yield from nodes

    def tree_total(self, bitmaps: SplitBitmaps) -> np.ndarray:
        """Sum each sample's leaf values, excluding `base`. Trees are paired so that one lookup covers both."""
        total = np.zeros(bitmaps.matches)
        trees = zip(self.value, self.routes(bitmaps, self.depth))
        for (values, leaves), *other_trees in batched(trees, 2):
            values = values[get_level_slice(self.depth)]
            for other_values, other_leaves in other_trees:
                leaves = other_leaves * np.uint16(len(values)) + leaves
                values = np.add.outer(
                    other_values[get_level_slice(self.depth)], values
                ).ravel()
            add_looked_up(total, values, leaves)
        return total

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return a prediction for each sample in an (n_features, n_samples) matrix."""
        return self.base + self.tree_total(SplitBitmaps(to_bins(self.edges, values)))

    def prediction(self) -> Column:
        """Return a column that scores the ensemble's feature columns with an Arrow UDF."""

        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(vectors)))

        return arrow_udf(predict, "double")(assemble_vector(self.features))

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based feature importances. A negative total gain is clipped to zero."""
        gains = [
            max(0.0, float(self.gain[self.split_feature == index].sum()))
            for index in range(len(self.features))
        ]
        return {
            name: gain / (sum(gains) or 1.0) for name, gain in zip(self.features, gains)
        }
