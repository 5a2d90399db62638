"""Test the tree split bitmaps against an element-wise comparison at every threshold."""

import numpy as np
import pytest

from turnstile.modeling.trees import NO_SPLIT, SplitBitmaps


@pytest.mark.parametrize("last_bin", [0, 1, 2, 37, 63, 64, 254])
def test_split_bitmaps_scan_rows_once_per_bit_of_bin_index(last_bin, monkeypatch):
    bins = (np.arange(1001) * 7 % (last_bin + 1)).astype(np.uint8)
    thresholds = np.arange(NO_SPLIT + 1)
    expected = np.packbits(bins > thresholds[:, None], axis=1)
    packbits_calls = []
    monkeypatch.setattr(
        np,
        "packbits",
        lambda bits, original=np.packbits: packbits_calls.append(bits)
        or original(bits),
    )
    assert np.array_equal(
        SplitBitmaps(bins[None]).right(np.zeros_like(thresholds), thresholds), expected
    )
    assert len(packbits_calls) == last_bin.bit_length()
