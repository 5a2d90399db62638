"""Test the exact Jaccard check on integer-encoded shingles against Python sets."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from turnstile.llm.sketches import ShingleSets, Similarity

TEXTS = st.lists(
    st.lists(st.sampled_from("abAé"), min_size=1, max_size=30), min_size=2, max_size=8
)


def reference_shingles(words, shingle_size):
    words = [word.replace("A", "a") for word in words]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    }


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 100), st.integers(1, 5))
def test_links_match_reference_jaccard(texts, threshold_pct, shingle_size):
    shingle_sets = ShingleSets(
        pa.array([" \t".join(words) for words in texts]),
        Similarity(threshold_pct, shingle_size),
    )
    reference_sets = [reference_shingles(words, shingle_size) for words in texts]
    for i, shingles in enumerate(reference_sets):
        expected = [
            100 * len(shingles & other) >= threshold_pct * len(shingles | other)
            for other in reference_sets[: i + 1]
        ]
        assert shingle_sets.links(i, np.arange(i + 1)).tolist() == expected


def test_links_pair_at_threshold_but_not_below():
    texts = [
        " ".join(f"w{i}" for i in range(num_shingles + 4))
        for num_shingles in (1000, 850, 849)
    ]
    assert ShingleSets(pa.array(texts), Similarity(85)).links(
        0, np.array([1, 2])
    ).tolist() == [True, False]
