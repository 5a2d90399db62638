"""Utilities for processing Arrow batches of text in bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

CHUNK_BYTES = 1 << 19
RETAINED_BYTES = 31 << 20
SUM_SLICE_SIZE = 1 << 15


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks whose `text` exceeds `chunk_bytes` by at most one value."""
    # After freeing a block this large, the C allocator reuses one chunk's working memory for the next chunk
    # instead of returning it to the OS, which would cost a page fault for every page.
    np.empty(RETAINED_BYTES, np.uint8)
    for batch in batches:
        row_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)[
            :-1
        ]
        chunk_starts = np.flatnonzero(
            np.diff(row_offsets // chunk_bytes, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` in chunks and return a column of `return_type`. Nulls are passed as empty strings."""

    @arrow_udf(return_type)
    def apply_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in split_batches(
                    [pa.record_batch({"text": texts})], chunk_bytes
                )
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and expression that uses it.
    return apply_udf.asNondeterministic()(coalesce(text, lit("")))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must ensure that group sizes are bounded."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object along with its classes. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def unpack_binary(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of a string or binary array, and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    flat_values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of adjacent offsets. This is the inverse of `unpack_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize),
        pa.py_buffer(flat_values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple,
) -> np.ndarray:
    """Sum a fixed-shape array over a DataFrame; `accumulate` adds one chunk of rows to a task's partial sum in place.

    The partial sums are split into slices and reduced on the executors, so the driver collects
    a single array regardless of the number of tasks.
    """
    result = np.zeros(shape)
    slice_offsets = np.append(np.arange(0, result.size, SUM_SLICE_SIZE), result.size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in split_batches(batches):
            accumulate(total, chunk)
        if total.any():
            yield pa.record_batch(
                {
                    "start": slice_offsets[:-1],
                    "part": pack_binary(total.ravel(), slice_offsets),
                }
            )

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_binary(batch["part"], "f8")[0].reshape(len(batch), -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"start": [key[0].as_py()], "part": [total.tobytes()]})

    schema = "start long, part binary"
    for start, slice_sum in (
        df.mapInArrow(sum_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_slices, schema)
        .collect()
    ):
        result.ravel()[start : start + SUM_SLICE_SIZE] = np.frombuffer(slice_sum)
    return result
