"""Pack tokenized documents into training sequences using best-fit decreasing bin packing."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
    xxhash64,
)

from turnstile.llm.batches import (
    split_batches,
    sizes_to_offsets,
    pack_binary,
    broadcast_model,
    unpack_binary,
)
from turnstile.llm.documents import select_id_and_text
from turnstile.llm.tokenizing import ENCODING_CHUNK_BYTES, TextEncoder
from turnstile.sources.scratch import materialize

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
PLACED_PIECES_SCHEMA = f"{PIECES_SCHEMA}, sequence_id long, offset long"
TOKENS_PER_BATCH = 1 << 20


class Placement(NamedTuple):
    """Assignment of equal-length pieces, from index `first` on, to `sequences`: `each` per sequence, starting at `offset`."""

    first: int
    sequences: range
    each: int
    offset: int


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf `r` of a segment tree holds `r` if some sequence has exactly that much free space, and each inner
    node holds the maximum of its subtree. Best-fit lookups and updates take one traversal each. Identically
    filled sequences are stored as one range, so the cost does not grow with the number of equal-length pieces.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._by_room = [[] for _ in range(capacity + 1)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest sequence it fits, or a new one, and return the sequence id and offset."""
        [placement] = self.place_all(length, 1)
        return placement.sequences[0], placement.offset

    def place_all(self, length: int, count: int) -> list[Placement]:
        """Place `count` equal-length pieces. A chosen sequence remains the best fit for as long as another piece fits."""
        placements, num_placed = [], 0
        while remaining := count - num_placed:
            needs_new_sequence = self._largest[1] < length
            free_space = (
                self._capacity if needs_new_sequence else self._tightest(length)
            )
            per_sequence = min(free_space // length, remaining)
            if needs_new_sequence:
                selected = range(self._opened, self._opened + remaining // per_sequence)
                self._opened = selected.stop
            else:
                sequences = self._by_room[free_space].pop()
                selected = sequences[: remaining // per_sequence]
                self._keep_open(sequences[len(selected) :], free_space)
            self._keep_open(selected, free_space - per_sequence * length)
            placements.append(
                Placement(
                    num_placed, selected, per_sequence, self._capacity - free_space
                )
            )
            num_placed += per_sequence * len(selected)
        return placements

    def _keep_open(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            self._by_room[free_space].append(sequences)
        self._refresh(free_space)

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        subtree_max = free_space if self._by_room[free_space] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    pool_documents: int = 25_000,
) -> DataFrame:
    """Tokenize and pack documents, returning `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset` per piece.

    Each document is encoded as its token ids followed by `end_id`, so a null or empty text is one token.
    Only documents longer than `capacity` are split: the first piece holds the remainder and the rest are full.
    `ids` holds little-endian unsigned 32-bit integers. Every row is packed regardless of its id.

    Packing is global across the corpus. Best-fit decreasing depends only on the histogram of piece lengths,
    so the plan is computed from those counts. Pieces are hash-partitioned into pools of about `pool_documents`
    documents. Each piece then gets a global index among pieces of its length and looks up its placement in the plan.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder_bc = broadcast_model(docs.sparkSession, TextEncoder(tokenizer_file, end_id))
    num_pools = max(1, math.ceil(docs.count() / pool_documents))
    pieces = select_id_and_text(docs).mapInArrow(
        lambda batches: _split_into_pieces(batches, encoder_bc.value, capacity),
        PIECES_SCHEMA,
    )
    pool_id = pmod(xxhash64("doc_id", "piece", "ids"), lit(num_pools)).cast("int")
    pieces = materialize(pieces.withColumn("pool", pool_id), "pieces")
    pool_counts = materialize(pieces.groupBy("pool", "length").count(), "lengths")
    length_counts = sorted(
        pool_counts.groupBy("length").agg(F.sum("count")).collect(), reverse=True
    )
    packer = BestFitPacker(capacity)
    plan_bc = broadcast_model(
        docs.sparkSession,
        {length: packer.place_all(length, count) for length, count in length_counts},
    )

    # Each (pool, length) group is preceded by a header row with the number of such pieces in earlier pools.
    start_index = F.sum("count").over(
        Window.partitionBy("length").orderBy("pool")
    ) - col("count")
    return (
        pieces.unionByName(
            pool_counts.select("pool", "length", start_index.alias("before")),
            allowMissingColumns=True,
        )
        .repartitionById(num_pools, "pool")
        .sortWithinPartitions(
            "pool", desc("length"), asc_nulls_last("before"), "doc_id", "piece", "ids"
        )
        .mapInArrow(
            lambda batches: _assign_to_sequences(
                batches, plan_bc.value, capacity, encoder_bc.value.dtype
            ),
            PLACED_PIECES_SCHEMA,
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's `ids` and `length`, plus the `doc_ids` and `offsets` of its pieces for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, capacity: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(chunk)), piece_counts)
        piece_index = (
            np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
        )
        stop = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(stop - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": start,
                "length": stop - start,
                "ids": pack_binary(ids, sizes_to_offsets(stop - start)),
            }
        )


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch],
    plan: dict[int, list[Placement]],
    capacity: int,
    dtype: np.dtype,
) -> Iterator[pa.RecordBatch]:
    global_index = 0
    chunk_size = max(1, TOKENS_PER_BATCH // capacity)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        sequence_ids, offsets = [], []
        for start_index, length in zip(
            chunk["before"].to_pylist(), chunk["length"].to_pylist()
        ):
            if start_index is not None:
                global_index = start_index
                continue
            placement = plan[length][
                bisect_right(plan[length], global_index, key=attrgetter("first")) - 1
            ]
            sequence_index, slot = divmod(
                global_index - placement.first, placement.each
            )
            sequence_ids.append(placement.sequences[sequence_index])
            offsets.append(placement.offset + slot * length)
            global_index += 1
        if not sequence_ids:
            continue
        chunk = chunk.filter(chunk["before"].is_null())
        ids, id_offsets = unpack_binary(chunk["ids"], dtype)
        output_columns = {
            "ids": pack_binary(ids.astype("<u4"), id_offsets),
            "sequence_id": sequence_ids,
            "offset": offsets,
        }
        yield pa.record_batch(
            {name: chunk[name] for name in ("doc_id", "piece", "start", "length")}
            | output_columns
        )
