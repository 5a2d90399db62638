"""Test feature binning against a binary search reference."""

import numpy as np
import pytest

from turnstile.modeling.trees import LOOKUP_BATCH_SIZE, to_bins


@pytest.mark.parametrize("matches", [0, 1, LOOKUP_BATCH_SIZE + 5])
def test_to_bins_matches_searchsorted_without_calling_it(matches, monkeypatch):
    edges = [[], [0.0], [-np.inf, 2.5, 7.0], list(range(254))]
    choices = [np.nan, np.inf, -np.inf, -0.0, *np.arange(-2, 260, 0.5)]
    values = np.random.default_rng(0).choice(choices, (len(edges), matches))
    expected = list(map(np.searchsorted, edges, values))
    monkeypatch.setattr(np, "searchsorted", None)
    bins = to_bins(edges, values)
    assert bins.dtype == np.uint8 and np.array_equal(bins, expected)
