"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its digests into runs. In each shuffle, groups of `fan_in` nodes (the `team` column)
exchange runs so that every node merges one subrange of the group's digest range. Each range is thus
reduced along its own binomial tree, and no node at any level holds more data than a leaf. A text takes
one entry per run regardless of its number of duplicates, and the texts themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from turnstile.llm.batches import map_groups, pack_binary, unpack_binary
from turnstile.llm.documents import select_id_and_text
from turnstile.sources.scratch import materialize

DIGEST_BYTES = 32
ENTRY_DTYPE = np.dtype(
    [("fingerprint", "S48"), ("keep_id", "<i8"), ("group_size", "<i8")]
)
NULL_ID_SENTINEL = np.iinfo(np.int64).max
RUNS_SCHEMA = "team long, part long, run binary"
GROUPS_SCHEMA = "fingerprint binary, keep_id long, group_size long"

# Matches any ASCII whitespace except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, run_entries: int = 500_000
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared after collapsing each run of ASCII whitespace to a single space; null is treated
    as empty. The smallest ID in each group is kept. Repeated rows all count towards `group_size` and
    get the same result. A row with a null ID is kept only if every ID in its group is null.

    To guard against SHA-256 collisions, entries are merged at each level only if their text lengths and an
    independent checksum also match. `run_entries` is roughly the number of entries a task holds in memory.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    normalised_df = select_id_and_text(docs).withColumn(
        "text", regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    digests_df = materialize(
        normalised_df.select("doc_id", _fingerprint(col("text")).alias("fingerprint")),
        "digests",
    )
    keep_id = coalesce(nullif("keep_id", lit(NULL_ID_SENTINEL)), "doc_id")
    return digests_df.join(
        find_duplicate_fingerprints(digests_df, fan_in, run_entries),
        "fingerprint",
        "left",
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        lower(F.hex(substring("fingerprint", 1, DIGEST_BYTES))).alias("text_sha256"),
    )


def find_duplicate_fingerprints(
    digests_df: DataFrame, fan_in: int, run_entries: int
) -> DataFrame:
    """Return the smallest `doc_id` and the row count for each `fingerprint` that occurs more than once."""
    num_partitions = digests_df.rdd.getNumPartitions()
    num_leaves = max(1, num_partitions, math.ceil(digests_df.count() / run_entries))

    def build_leaf_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run_idx, run in enumerate(_build_sorted_runs(batches, run_entries)):
            leaf_id = (
                TaskContext.get().partitionId() + run_idx * num_partitions
            ) % num_leaves
            yield from _partition_run(run, leaf_id // fan_in, fan_in).to_batches()

    runs_df = digests_df.mapInArrow(build_leaf_runs, RUNS_SCHEMA)
    parts = fan_in
    while parts < num_leaves:
        parts *= fan_in
        runs_df = map_groups(
            runs_df,
            ["team", "part"],
            partial(_merge_and_repartition, fan_in=fan_in, parts=parts),
            RUNS_SCHEMA,
        )
    return map_groups(runs_df, ["team", "part"], _build_duplicate_groups, GROUPS_SCHEMA)


def _fingerprint(text: Column) -> Column:
    collision_checks = [
        lpad(F.hex(value), 16, "0") for value in (octet_length(text), xxhash64(text))
    ]
    return unhex(concat(sha2(text, 256), *collision_checks))


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch], run_entries: int
) -> Iterator[np.ndarray]:
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), run_entries):
            chunk = batch.slice(start, run_entries)
            entries = np.ones(len(chunk), ENTRY_DTYPE)
            entries["fingerprint"] = unpack_binary(
                chunk["fingerprint"], ENTRY_DTYPE["fingerprint"]
            )[0]
            entries["keep_id"] = chunk["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
            buffered.append(entries)
            if sum(map(len, buffered)) >= run_entries:
                yield _merge_runs(buffered)
                buffered = []
    if buffered:
        yield _merge_runs(buffered)


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    # The stable sort is a natural merge sort: it detects presorted runs and merges them without re-sorting.
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    group_starts = np.flatnonzero(
        np.append(True, entries["fingerprint"][1:] != entries["fingerprint"][:-1])
    )
    merged = entries[group_starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], group_starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _merge_shuffled_runs(received: pa.Table) -> np.ndarray:
    return _merge_runs(
        [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in received["run"]]
    )


def _partition_run(run: np.ndarray, group_id: int, parts: int) -> pa.Table:
    """Range-partition a sorted run into `parts` equal-width digest ranges."""
    digest_prefixes = run["fingerprint"].astype("S4").view(">u4").astype(np.int64)
    part_ids, starts = np.unique(digest_prefixes * parts >> 32, return_index=True)
    return pa.table(
        {
            "team": np.full(len(part_ids), group_id),
            "part": part_ids,
            "run": pack_binary(run, np.append(starts, len(run))),
        }
    )


def _merge_and_repartition(received: pa.Table, *, fan_in: int, parts: int) -> pa.Table:
    return _partition_run(
        _merge_shuffled_runs(received), received["team"][0].as_py() // fan_in, parts
    )


def _build_duplicate_groups(received: pa.Table) -> pa.Table:
    merged = _merge_shuffled_runs(received)
    groups = {
        name: merged[name][merged["group_size"] > 1] for name in ENTRY_DTYPE.names
    }
    return pa.table(
        groups
        | {
            "fingerprint": pack_binary(
                groups["fingerprint"], np.arange(len(groups["keep_id"]) + 1)
            )
        }
    )
