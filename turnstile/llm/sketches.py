"""Word shingling, bottom-k sketches and Jaccard similarity estimation."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

SKETCH_SCHEMA = "digest binary, n_shingles long, sketch array<long>"
SKETCH_ARROW_TYPE = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "sketch": pa.list_(pa.int64())}
)
EMPTY_SLOT = np.iinfo(np.int64).max
# Odd multiplier for the polynomial hash that combines a shingle's word hashes.
HASH_MULTIPLIER = 0x5851F42D4C957F2D


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words`
    consecutive words, or all words of a shorter text. A sketch holds the `sketch_size` smallest values
    of a single hash function over the shingles. Sketches only filter candidates, with a false negative
    rate below `miss_rate`, and never confirm a match on their own.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def least_shared(self) -> int:
        """Return the minimum overlap that a true pair has in a full union sketch, except with probability `miss_rate`."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        if not (
            min_overlap := sum(
                tail_prob <= self.miss_rate for tail_prob in binomial_cdf
            )
        ):
            raise ValueError(
                "The sketch is too small to reach this miss rate at so low a similarity."
            )
        return min_overlap

    def summarise(self, texts: pa.Array) -> pa.Array:
        """Return the digest of the normalized words, the distinct shingle count and the sketch for each text."""
        summaries = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.lower().split()
            word_hashes = np.fromiter(
                map(xxh3_64_intdigest, words), np.uint64, len(words)
            ).view(np.int64)
            hashes = word_hashes
            for offset in range(1, min(self.shingle_words, len(words))):
                hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
            hashes = np.sort(hashes)
            unique_hashes = np.concatenate(
                [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
            )
            summaries.append(
                (
                    hashlib.sha256(b" ".join(words)).digest(),
                    len(unique_hashes),
                    unique_hashes[: self.sketch_size],
                )
            )
        return pa.array(summaries, SKETCH_ARROW_TYPE)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set as tuples of unhashed words."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def stack(self, sketches: pa.ChunkedArray) -> np.ndarray:
        """Stack sketches as the rows of a matrix, padding short ones with `EMPTY_SLOT`."""
        sketches = sketches.combine_chunks()
        matrix = np.full((len(sketches), self.sketch_size), EMPTY_SLOT)
        matrix[
            np.arange(self.sketch_size) < sketches.value_lengths().to_numpy()[:, None]
        ] = sketches.flatten()
        return matrix

    def plausible(
        self, sketch: np.ndarray, others: np.ndarray, min_overlap: int
    ) -> np.ndarray:
        """Return a mask of the `others` that are near-duplicate candidates, based on their union sketch with `sketch`.

        The fraction of union-sketch values present in both estimates the Jaccard similarity, and is exact
        if the union is smaller than a sketch.
        """
        size = self.sketch_size
        num_smaller = np.searchsorted(sketch, others)
        is_valid = others != EMPTY_SLOT
        is_shared = (sketch[np.minimum(num_smaller, size - 1)] == others) & is_valid
        cumulative_shared = is_shared.cumsum(axis=1)
        overlap = (
            is_shared
            & (np.arange(1, size + 1) + num_smaller - cumulative_shared < size)
        ).sum(axis=1)
        union_size = (
            is_valid.sum(axis=1)
            + np.count_nonzero(sketch != EMPTY_SLOT)
            - cumulative_shared[:, -1]
        )
        return np.where(
            union_size < size,
            100 * overlap >= self.percent * union_size,
            overlap >= min_overlap,
        )


class ShingleSets:
    """Lazily built shingle sets for a block of texts, each of which must contain at least one word.

    Shingles are dictionary-encoded rather than hashed, so comparing their ids is exact.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, similarity: Similarity
    ) -> None:
        self._texts = texts.cast(pa.large_binary())
        self._similarity = similarity
        self._numbers = defaultdict(count().__next__)
        self._sets = {}

    def links(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidate_rows` whose Jaccard similarity with `row` meets the threshold."""
        query_set = self._set(row)
        candidate_sets = [self._set(candidate) for candidate in candidate_rows.tolist()]
        in_query = np.zeros(len(self._numbers), bool)
        in_query[query_set] = True
        sizes = np.fromiter(map(len, candidate_sets), np.int64, len(candidate_sets))
        overlap = np.add.reduceat(
            in_query.take(np.concatenate(candidate_sets)),
            sizes.cumsum() - sizes,
            dtype=np.int64,
        )
        return 100 * overlap >= self._similarity.percent * (
            len(query_set) + sizes - overlap
        )

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            shingles = self._similarity.shingles(self._texts[row].as_py())
            self._sets[row] = np.fromiter(
                map(self._numbers.__getitem__, shingles), np.intp, len(shingles)
            )
        return self._sets[row]
