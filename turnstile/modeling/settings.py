"""Gradient boosting hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass, replace

from turnstile.modeling.trees import MAX_BINS, MAX_DEPTH

# Upper bound on the summed learning rates of the trees started in one pass.
MAX_COMBINED_LEARNING_RATE = 0.8
# Spread even small ensembles over this many passes, so later trees can correct earlier ones.
MIN_PASSES = 12


@dataclass(frozen=True, order=True)
class BoostingSettings:
    """Boosting hyperparameters. `column_share` and `row_share` are the per-tree feature and row subsampling rates.

    Each feature is discretized into at most `max_bins` bins, whose edges are the candidate splits. Up to
    `overlap` trees start in one pass over the data. With an overlap of 0, trees are trained sequentially,
    which takes one pass per level of each tree.
    """

    column_share: float = 0.8
    learning_rate: float = 0.05
    max_depth: int = 6
    n_trees: int = 200
    row_share: float = 0.8
    seed: int = 42
    max_bins: int = 64
    overlap: int = 16

    def __post_init__(self) -> None:
        if not all(
            0 < rate <= 1
            for rate in (self.column_share, self.learning_rate, self.row_share)
        ):
            raise ValueError(
                "column_share, learning_rate and row_share must be above 0 and at most 1."
            )
        if not 1 <= self.max_depth <= MAX_DEPTH or self.n_trees < 1:
            raise ValueError(
                f"max_depth must be between 1 and {MAX_DEPTH}, and n_trees at least 1."
            )
        if not 2 <= self.max_bins <= MAX_BINS or self.overlap < 0:
            raise ValueError(
                f"max_bins must be between 2 and {MAX_BINS}, and overlap at least 0."
            )

    @property
    def trees_per_pass(self) -> int:
        """The maximum number of trees that can start from the same residuals."""
        return max(
            1,
            min(
                self.overlap,
                int(MAX_COMBINED_LEARNING_RATE / self.learning_rate),
                self.n_trees // MIN_PASSES,
            ),
        )

    def is_start_of(self, other: BoostingSettings) -> bool:
        """Return whether these settings produce a prefix of the ensemble that `other` produces."""
        is_compatible = (
            replace(other, n_trees=self.n_trees) == self
            and other.trees_per_pass == self.trees_per_pass
        )
        return is_compatible and self.n_trees <= other.n_trees


DEFAULT_SETTINGS = BoostingSettings()
