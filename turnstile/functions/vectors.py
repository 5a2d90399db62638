"""Assemble numeric columns into arrays, and convert those between Arrow and NumPy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr


def assemble_vector(columns: Sequence[str]) -> Column:
    """Combine the named numeric columns into one array of doubles."""
    elements_sql = ", ".join(f"double(`{name}`)" for name in columns)
    return expr(f"cast(array({elements_sql}) AS array<double>)")


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix of shape (vector size, number of vectors)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(vectors), len(values) // max(len(vectors), 1)).T
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column of arrays; the inverse of `to_matrix`."""
    vector_size, num_vectors = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_vectors + 1, dtype=np.int32) * vector_size, matrix.T.ravel()
    )


def group_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group record batches into chunks of about `target_rows` rows to amortize per-call overhead."""
    chunk, buffered_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= target_rows:
            yield chunk
            chunk, buffered_rows = [], 0
    if buffered_rows:
        yield chunk
