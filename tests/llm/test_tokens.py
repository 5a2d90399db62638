"""Test encoding, token files and packing against the tokenizers library and a reference best-fit implementation."""

import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from tests.support import session_settings
from turnstile.llm import plans, token_files, tokenizing
from turnstile.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from turnstile.llm.token_files import read_token_files, write_token_files
from turnstile.llm.tokenizing import TextEncoder

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x85\xa0 　́'.,<|>!aZsΣéЖ漢😀7\0",
    "'ll",
    "'re",
    "word",
    "  ",
    "<|endoftext|>",
]
load_reference_tokenizer = cache(Tokenizer.from_file)
load_encoder = cache(TextEncoder)


def reference_token_ids(tokenizer_file, text, end_id):
    return (
        *load_reference_tokenizer(tokenizer_file)
        .encode(text or "", add_special_tokens=False)
        .ids,
        end_id,
    )


def unpack_token_ids(binary):
    return tuple(np.frombuffer(binary, "<u4").tolist())


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["left out", *texts])[1:])
    return [tuple(part.tolist()) for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(any_tokenizer_file, texts):
    expected = [reference_token_ids(any_tokenizer_file, text, 1) for text in texts]
    assert encode_texts(load_encoder(any_tokenizer_file, 1), texts) == expected


def test_plain_letter_encoding_matches_reference_tokenizer(any_tokenizer_file):
    letters = [
        letter
        for letter in map(chr, range(0x500))
        if re.fullmatch(tokenizing.PLAIN_WORD_PATTERN, letter)
    ]
    texts = [f"{letter} a{letter} {letter}{letter}z" for letter in letters]
    expected = [reference_token_ids(any_tokenizer_file, text, 1) for text in texts]
    assert encode_texts(load_encoder(any_tokenizer_file, 1), texts) == expected


def test_cache_eviction_does_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 50)
    for seed in range(3):
        assert encode_texts(
            load_encoder(tokenizer_file, 1), [random_text(seed, 9)]
        ) == [reference_token_ids(tokenizer_file, random_text(seed, 9), 1)]


def test_hash_collisions_do_not_change_token_ids(tokenizer_file, monkeypatch):
    monkeypatch.setattr(
        tokenizing, "_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = TextEncoder(tokenizer_file, 1)
    for seed in (0, 1, 0):
        assert encode_texts(encoder, [random_text(seed, 9)]) == [
            reference_token_ids(tokenizer_file, random_text(seed, 9), 1)
        ]


@pytest.mark.parametrize(("added", "dtype"), [("7", np.uint16), ("new", np.uint32)])
@pytest.mark.parametrize("is_listed", [False, True])
def test_infers_id_dtype_without_building_tokenizer(
    tmp_path, monkeypatch, is_listed, added, dtype
):
    vocab = {str(token_id): token_id for token_id in range(1 << 16)}
    tokenizer = Tokenizer(
        models.Unigram([(word, -1.0) for word in vocab], 0)
        if is_listed
        else models.WordLevel(vocab, "0")
    )
    tokenizer.add_tokens([added])
    tokenizer.save(path := str(tmp_path / "full.json"))
    with monkeypatch.context() as patched:
        patched.setattr(tokenizing, "Tokenizer", None)
        encoder = TextEncoder(path, 1)
    assert encoder.dtype == dtype
    assert encode_texts(encoder, [added]) == [reference_token_ids(path, added, 1)]


def test_trailing_whitespace_is_not_split_by_next_text(any_tokenizer_file):
    texts = ["\n\n", "\u0301", "\n\n", "word"]
    expected = [reference_token_ids(any_tokenizer_file, text, 1) for text in texts]
    assert encode_texts(load_encoder(any_tokenizer_file, 1), texts) == expected


def test_unknown_tokenizer_type_encodes_full_text_and_large_ids_use_32_bits(
    spark, tmp_path
):
    phrase_tokenizer = Tokenizer(models.WordLevel({"?": 0, "two words": 70_000}, "?"))
    phrase_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(",")
    phrase_tokenizer.save(str(tmp_path / "phrases.json"))
    write_token_files(
        create_documents_df(spark, [(1, "two words,more")]),
        str(tmp_path),
        str(tmp_path / "phrases.json"),
        9,
    )
    assert unpack_token_ids(read_token_files(spark, str(tmp_path)).first().ids) == (
        70_000,
        0,
        9,
    )


def test_token_files_contain_all_rows_in_order_after_task_retries(
    spark, tokenizer_file, tmp_path, monkeypatch
):
    write_shard = token_files._write_shard

    def write_shard_and_fail_first_attempt(*args):
        yield from write_shard(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    monkeypatch.setattr(token_files, "_write_shard", write_shard_and_fail_first_attempt)
    rows = [*((i * 7 % 61, random_text(i, i)) for i in range(61)), *EDGE_CASE_ROWS]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        shards = sorted(
            write_token_files(
                create_documents_df(spark, rows), tmp_path.as_uri(), tokenizer_file, 1
            ).collect()
        )
    assert len(shards) > 2

    actual_rows = sorted(
        read_token_files(spark, tmp_path.as_uri()).collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, reference_token_ids(tokenizer_file, text, 1)) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, unpack_token_ids(row.ids)) for row in actual_rows)
        == expected
    )
    assert [row.doc_id for row in actual_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    all_tokens = np.concatenate(
        [np.memmap(tmp_path / f"{shard.name}.tokens", "<u2", "r") for shard in shards]
    )
    assert len(all_tokens) == sum(row.n_tokens for row in actual_rows)
    assert all(
        tuple(all_tokens[row.start : row.start + row.n_tokens])
        == unpack_token_ids(row.ids)
        for row in actual_rows
    )

    (tmp_path / f"{shards[0].name}.tokens").write_bytes(b"")
    with pytest.raises(PythonException, match="do not have the sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_file_plan_reports_offsets_and_checksums(
    spark, small_dir, tokenizer_file
):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = reference_token_ids(
            tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k"), row["text"], 1
        )
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert sorted(plans.token_file_contents(spark, small_dir).collect()) == expected


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_selects_best_fit_sequence(capacity):
    packer = BestFitPacker(capacity)
    free_space = defaultdict(lambda: capacity)
    rng = random.Random(capacity)
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        sequence, offset = packer.place(length)
        assert free_space[sequence] == best_fit_space == capacity - offset
        free_space[sequence] -= length


def test_pieces_reconstruct_documents_and_fill_sequences_without_gaps(
    spark, tokenizer_file
):
    rows = [
        *((i, random_text(i, i % 40)) for i in range(150)),
        (200, " a" * 63),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file,
        2,
        capacity=64,
        pool_documents=50,
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = reference_token_ids(tokenizer_file, text, 2)
        stops = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected.update(
            (doc_id, n, max(0, stop - 64), ids[max(0, stop - 64) : stop])
            for n, stop in enumerate(stops)
        )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    assert (
        Counter(
            (piece.doc_id, piece.piece, piece.start, unpack_token_ids(piece.ids))
            for piece in pieces
        )
        == expected
    )

    sequences = defaultdict(tuple)
    for piece in pieces:
        assert piece.offset == len(sequences[piece.sequence_id]) <= 64 - piece.length
        sequences[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_multi_pool_packing_matches_reference_best_fit_decreasing(
    spark, tokenizer_file
):
    rng, free_space = random.Random(9), []
    rows = [(i, " a" * rng.randrange(50)) for i in range(400)]
    for length in sorted(
        (len(reference_token_ids(tokenizer_file, text, 2)) for _, text in rows),
        reverse=True,
    ):
        if max(free_space, default=0) < length:
            free_space.append(64)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        tokenizer_file,
        2,
        capacity=64,
        pool_documents=40,
    )
    assert sorted(
        64 - row.length for row in assemble_sequences(packed_df).collect()
    ) == sorted(free_space)


def test_packing_plan_overhead_is_under_one_percent(spark, medium_dir):
    sequence_count, token_count = (
        plans.packed_pieces(spark, medium_dir)
        .selectExpr("count(DISTINCT sequence_id)", "sum(length)")
        .first()
    )
    assert token_count / 1024 <= sequence_count < 1.01 * token_count / 1024


def test_empty_input_produces_no_files_or_pieces(
    spark, no_docs, tokenizer_file, tmp_path
):
    assert write_token_files(no_docs, str(tmp_path), tokenizer_file, 1).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(no_docs, tokenizer_file, 2, 64).collect() == []
