"""Read and write a tokenized corpus as flat files that a trainer can memory-map.

The corpus is range-partitioned by `doc_id` into shards of three little-endian files each:

    NAME.tokens   all token ids, as uint16 if the vocabulary fits, otherwise uint32
    NAME.offsets  each document's start offset in NAME.tokens plus the final end offset, as uint64
    NAME.ids      document ids, as int64

The Parquet table `manifest` lists the shards in order. A shard's `base` is the total token count of
the preceding shards, so `base` plus an offset is a global position in the corpus. Each task attempt
writes uniquely named files that are committed only by the manifest, so failed or retried tasks are safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, xxhash64

from turnstile.llm.batches import split_batches, pack_binary, broadcast_model
from turnstile.llm.documents import select_id_and_text
from turnstile.llm.scans import with_exclusive_prefix_sum
from turnstile.llm.tokenizing import ENCODING_CHUNK_BYTES, TextEncoder
from turnstile.sources.scratch import materialized

SHARDS_SCHEMA = "shard long, name string, token_bytes long, n_docs long, n_null_ids long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
SHARDS_PER_BAND = 4096
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Write each text's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    `folder` is a path or URI shared by all executors and must not already contain a manifest. Null texts
    are treated as empty and duplicate rows are kept. Null ids sort first; ties are broken by a hash of the text.
    """
    spark = docs.sparkSession
    encoder = broadcast_model(spark, TextEncoder(tokenizer_file, end_id))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_metadata = sorted_docs.mapInArrow(
        lambda batches: _write_shard(batches, folder, encoder.value), SHARDS_SCHEMA
    )
    with materialized(shard_metadata, "shards") as shards:
        band = floor(col("shard") / SHARDS_PER_BAND)
        manifest = with_exclusive_prefix_sum(
            shards, "base", "n_tokens", group="token_bytes", order="shard", band=band
        )
        manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard with its index, file name, sizes and `base` offset."""
    return spark.read.schema(f"{SHARDS_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global `start` offset, `n_tokens`, and `ids` as little-endian 32-bit integers."""
    manifest = read_manifest(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(folder, shard)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, DOCUMENTS_SCHEMA
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    if not rest.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), folder
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else folder)


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches, ENCODING_CHUNK_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    n_docs = n_null_ids = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{path}/{name}.ids") as id_file,
    ):
        offset_file.write(bytes(8))
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_file.write(token_ids.astype(f"<u{token_ids.itemsize}").tobytes())
            offset_file.write((n_tokens + offsets[1:]).astype("<u8").tobytes())
            id_file.write(
                chunk["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes()
            )
            n_docs += len(chunk)
            n_null_ids += chunk["doc_id"].null_count
            n_tokens += len(token_ids)
    sizes = {
        "token_bytes": encoder.dtype.itemsize,
        "n_docs": n_docs,
        "n_null_ids": n_null_ids,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, **sizes}])


def _read_shard(folder: str, shard: dict) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents in batches, using memory mapping for mounted files and range reads for remote ones."""
    filesystem, path = _resolve_filesystem(folder)
    token_bytes = shard["token_bytes"]
    with (
        filesystem.open_input_file(f"{path}/{shard['name']}.tokens") as token_file,
        filesystem.open_input_file(f"{path}/{shard['name']}.offsets") as offset_file,
        filesystem.open_input_file(f"{path}/{shard['name']}.ids") as id_file,
    ):
        file_sizes = token_file.size(), offset_file.size(), id_file.size()
        if file_sizes != (
            shard["n_tokens"] * token_bytes,
            (shard["n_docs"] + 1) * 8,
            shard["n_docs"] * 8,
        ):
            raise ValueError(
                f"The files of {shard['name']} do not have the sizes that the manifest gives."
            )
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(id_file.read_buffer(), "<i8")
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // TOKENS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, stop in pairwise([*batch_starts, shard["n_docs"]]):
            bounds = offsets[start : stop + 1]
            tokens = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * token_bytes),
                f"<u{token_bytes}",
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[start:stop],
                        mask=np.arange(start, stop) < shard["n_null_ids"],
                    ),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pack_binary(tokens.astype("<u4"), bounds - bounds[0]),
                }
            )
