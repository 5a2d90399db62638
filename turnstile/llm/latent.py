"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomised SVD.

Feature hashing maps words to a fixed number of terms, so table sizes are independent of corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.llm.batches import sizes_to_offsets, sum_over_texts
from turnstile.llm.symbols import SymbolBatch, build_case_fold_table

TERM_BITS = 18
PADDING_TERM_ID = 1 << TERM_BITS
WORD_CATEGORIES = ("L", "M", "N", "Cs")
OVERSAMPLING = 16
POWER_ITERATIONS = 2
# Eigenvalues below this fraction of the largest are treated as float32 rounding noise.
NEGLIGIBLE_RATIO = 1e-6
SUM_CHUNK_SIZE = 16
# Number of latent vector sums per batch, sized to fit in the CPU cache.
SUM_BATCH_SIZE = 512


class Passages:
    """Texts split into sliding-window passages of `2 * stride` words with 50% overlap.

    `words` holds the word hashes of all texts and `word_bounds` holds each text's offsets into it. Passage
    `p` belongs to text `text[p]` and starts at word `start[p]` of that text. Texts with no words have no passages.
    """

    def __init__(
        self, texts: Sequence[str], case_fold_table: np.ndarray, stride: int
    ) -> None:
        symbols = SymbolBatch(texts, case_fold_table)
        self.words, word_positions = symbols.words()
        self.word_bounds = np.searchsorted(word_positions, symbols.bounds)
        word_counts = np.diff(self.word_bounds)
        half_counts = np.where(
            word_counts > 0, np.maximum(2, -(-word_counts // stride)), 0
        )
        half_offsets = sizes_to_offsets(half_counts)
        self._halves = np.full((half_offsets[-1], stride), PADDING_TERM_ID, np.int32)
        flat_indices = np.arange(len(self.words)) + np.repeat(
            half_offsets[:-1] * stride - self.word_bounds[:-1], word_counts
        )
        self._halves.ravel()[flat_indices] = to_term_ids(self.words)
        text_indices = np.repeat(np.arange(len(word_counts)), half_counts)
        self._opening = np.flatnonzero(text_indices[1:] == text_indices[:-1])
        self.text = text_indices[self._opening]
        self.start = (self._opening - half_offsets[self.text]) * stride

    def sorted_terms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of sorted term ids per passage and a mask marking each term's first occurrence."""
        terms = np.sort(
            np.hstack([self._halves[self._opening], self._halves[self._opening + 1]]),
            axis=1,
        )
        return terms, np.diff(terms, axis=1, prepend=np.int32(-1)) != 0

    def norms(self, idf: np.ndarray, binary: bool = False) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector. If `binary`, count each term once per passage."""
        terms, is_first = self.sorted_terms()
        positions = np.arange(terms.shape[1], dtype=np.int32)
        # Weight successive occurrences of a term 1, 3, 5, ... so that they sum to its squared count.
        weights = (
            is_first
            if binary
            else 2 * (positions - np.maximum.accumulate(is_first * positions, axis=1))
            + 1
        )
        return np.sqrt((weights * idf[terms] ** 2).sum(axis=1))

    def times(
        self, term_to_row: np.ndarray, matrix: np.ndarray, binary: bool = False
    ) -> np.ndarray:
        """Multiply the sparse term-count matrix (term presence if `binary`) by a dense matrix with one row per term."""
        if binary:
            terms, is_first = self.sorted_terms()
            return _sum_selected_rows(
                matrix, term_to_row[np.where(is_first, terms, PADDING_TERM_ID)]
            )
        sums = _sum_selected_rows(matrix, term_to_row[self._halves])
        return sums[self._opening] + sums[self._opening + 1]

    def add_transposed(
        self, acc: np.ndarray, term_to_row: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Multiply the transposed term-count matrix by `vectors` (one per passage) and add the result to `acc` in place."""
        half_vectors = np.zeros(
            (len(self._halves) + 1, vectors.shape[1]), vectors.dtype
        )
        half_vectors[self._opening] = vectors
        half_vectors[self._opening + 1] += vectors
        rows = term_to_row[self._halves].ravel()
        positions = np.flatnonzero(rows)
        unique_rows, counts = np.unique(rows[positions], return_counts=True)
        # Sum each term's occurrences in fixed-size chunks, padded with the index of the trailing zero vector.
        chunk_offsets = sizes_to_offsets(-(-counts // SUM_CHUNK_SIZE))
        chunks = np.full((chunk_offsets[-1], SUM_CHUNK_SIZE), len(self._halves))
        flat_indices = np.arange(len(positions)) + np.repeat(
            chunk_offsets[:-1] * SUM_CHUNK_SIZE - sizes_to_offsets(counts)[:-1], counts
        )
        chunks.ravel()[flat_indices] = (
            positions[np.argsort(rows[positions])] // self._halves.shape[1]
        )
        acc[unique_rows] += np.add.reduceat(
            _sum_selected_rows(half_vectors, chunks), chunk_offsets[:-1]
        )


@dataclass(frozen=True)
class LatentSpace:
    """A projection from term counts to latent vectors. Row 0 of `projection` is zero, for out-of-vocabulary terms."""

    row_of_term: np.ndarray
    projection: np.ndarray

    def embed(self, passages: Passages, binary: bool = False) -> np.ndarray:
        """Project the passages' TF-IDF vectors onto the leading right singular vectors."""
        return passages.times(self.row_of_term, self.projection, binary)


def _sum_selected_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(row_indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(row_indices), SUM_BATCH_SIZE):
        batch_sums = sums[start : start + SUM_BATCH_SIZE]
        for rows in row_indices[start : start + SUM_BATCH_SIZE].T:
            batch_sums += matrix.take(rows, axis=0)
    return sums


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a term id using its top `TERM_BITS` bits."""
    return (word_hashes >> (64 - TERM_BITS)).astype(np.int32)


def compute_idf(texts: DataFrame, stride: int) -> tuple[np.ndarray, int]:
    """Return each term's smoothed IDF, treating passages as documents, and the total passage count."""
    case_fold_table = build_case_fold_table(WORD_CATEGORIES)

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        terms, is_first = Passages(
            batch["text"].to_pylist(), case_fold_table, stride
        ).sorted_terms()
        np.add.at(acc, terms[is_first], 1.0)
        acc[-1] += len(terms)

    counts = sum_over_texts(
        texts.select("text"), accumulate_counts, (PADDING_TERM_ID + 2,)
    )
    idf = np.log1p((1 + counts[-1]) / (1 + counts[:PADDING_TERM_ID]))
    return np.append(idf, 0).astype(np.float32), int(counts[-1])


def randomised_svd(
    texts: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    stride: int,
    rank: int,
    high_weight_texts: DataFrame | None = None,
) -> LatentSpace:
    """Compute the top `rank` right singular vectors of the passage-term matrix of `texts`, restricted to `vocabulary`.

    Each row of the matrix A is a passage's L2-normalised TF-IDF vector scaled by the square root of its
    text's `weight`. Starting from a thin random basis, each iteration multiplies the basis by A^T A on the
    executors and orthonormalises the product. The singular vectors come from the Nystrom approximation
    of A^T A built from the final product. If a few texts account for much of the weight, pass them as
    `high_weight_texts`: the power iterations, which only refine the basis, then read just that subset,
    while the final pass reads all texts.
    """
    case_fold_table = build_case_fold_table(WORD_CATEGORIES)
    term_to_row = np.zeros(PADDING_TERM_ID + 1, np.int32)
    term_to_row[vocabulary] = np.arange(1, len(vocabulary) + 1)
    idf_weights = np.append(0.0, idf[vocabulary])[:, None]

    def multiply_by_gram_matrix(df: DataFrame, basis: np.ndarray) -> np.ndarray:
        weighted_basis = np.ascontiguousarray(idf_weights * basis, np.float32)

        def accumulate_product(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            passages = Passages(batch["text"].to_pylist(), case_fold_table, stride)
            scale = (
                batch["weight"].to_numpy()[passages.text] / passages.norms(idf) ** 2
            ).astype(np.float32)
            passages.add_transposed(
                acc,
                term_to_row,
                passages.times(term_to_row, weighted_basis) * scale[:, None],
            )

        return idf_weights * sum_over_texts(df, accumulate_product, basis.shape)

    product = np.random.default_rng(0).standard_normal(
        (len(idf_weights), min(len(idf_weights), rank + OVERSAMPLING))
    )
    for df in [
        texts if high_weight_texts is None else high_weight_texts
    ] * POWER_ITERATIONS + [texts]:
        basis, _ = np.linalg.qr(product)
        product = multiply_by_gram_matrix(df, basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > NEGLIGIBLE_RATIO * eigenvalues[-1]
    components, _, _ = np.linalg.svd(
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    )
    return LatentSpace(
        term_to_row,
        np.ascontiguousarray(idf_weights * components[:, :rank], np.float32),
    )
