"""Benchmark decontamination: detect verbatim or paraphrased benchmark items in a corpus.

Every passage of every document is projected into a latent space and compared with the benchmark by cosine
similarity. Term frequencies are binary, so a repeated word cannot mask a nearby leak. An exact match is
always a candidate, regardless of its similarity. A candidate is confirmed if enough of the item's words
occur there in order, with a lower threshold when the item's answer appears nearby. The corpus is scanned
but never shuffled: the benchmark is broadcast in bounded-size blocks, each with its own latent space.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    array_sort,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from turnstile.llm.batches import map_texts, broadcast_model
from turnstile.llm.documents import select_id_and_text
from turnstile.llm.latent import (
    PADDING_TERM_ID,
    WORD_CATEGORIES,
    LatentSpace,
    Passages,
    compute_idf,
    randomised_svd,
    to_term_ids,
)
from turnstile.llm.symbols import GOLDEN, build_case_fold_table
from turnstile.sources.scratch import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}\x{10000}-\x{10FFFF}]+"
LEAKS_SCHEMA = "array<struct<item_id long, start_word long, cosine double, overlap double, has_answer boolean>>"
LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "start_word": pa.int64(),
        "cosine": "f8",
        "overlap": "f8",
        "has_answer": pa.bool_(),
    }
)
SEARCH_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search parameters for leak detection. Words are case-insensitive runs of letters and digits."""

    # Passages start every `stride` words and are 2 * `stride` words long.
    stride: int = 16
    # Longer items are split evenly and each part is searched for. Shorter items are skipped to avoid false positives.
    max_words: int = 64
    min_words: int = 5
    rank: int = 128
    # Minimum cosine similarity for a candidate, as a fraction of what an exact copy would score against its passage.
    min_cosine_share: float = 0.45
    # Minimum fraction of an item that must occur in order, both by word count and by IDF weight.
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    # Number of trailing words used as the answer when an item has no explicit one.
    closing_words: int = 3
    block_items: int = 1024


class BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    answer: np.ndarray


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` (the best match per item, sorted by `item_id`) for each row.

    Each match records its passage's starting word offset, the cosine similarity, the overlap and
    whether the answer is present. `benchmark` has `item_id`, `text` and optionally `answer`. Texts that
    are null or contain no words are never contaminated, and null or too-short items match nothing.
    """
    leaks = reduce(
        concat,
        _iter_leak_columns(docs, benchmark, settings),
        array().cast(LEAKS_SCHEMA),
    )
    leaks_df = select_id_and_text(docs).select(
        "doc_id", array_sort(leaks).alias("leaks")
    )
    return leaks_df.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows of `docs` that match no benchmark item, unchanged."""
    return reduce(
        lambda df, leaks: df.filter(size(leaks) == 0),
        _iter_leak_columns(docs, benchmark, settings),
        docs,
    )


def compute_weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> np.ndarray:
    """Return the maximum weight of a common subsequence of `item_words` and `text`, for each row of per-word `weights`."""
    matches = item_words[:, None] == text
    matches = matches[:, matches.any(axis=0)]
    scores = np.zeros((len(weights), matches.shape[1] + 1))
    for word_idx in np.flatnonzero(matches.any(axis=1)):
        match_scores = scores[:, :-1] + weights[:, word_idx, None] * matches[word_idx]
        scores[:, 1:] = np.maximum.accumulate(
            np.maximum(scores[:, 1:], match_scores), axis=1
        )
    return scores[:, -1]


class ExactMatchIndex:
    """An index for exact item matches: a prefix hash finds candidate positions, which are then compared in full."""

    def __init__(self, items: list[np.ndarray], prefix_length: int) -> None:
        self._width = min([prefix_length, *map(len, items)])
        self._lengths = defaultdict(set)
        self._numbers = defaultdict(list)
        for item_idx, words in enumerate(items):
            self._lengths[int(self._openings(words)[0])].add(len(words))
            self._numbers[words.tobytes()].append(item_idx)
        self._sieve = np.zeros(PADDING_TERM_ID, bool)
        self._sieve[to_term_ids(np.fromiter(self._lengths, np.uint64))] = True

    def find(self, passages: Passages, stride: int) -> Iterator[tuple[int, int]]:
        """Yield (passage index, item index) for each exact match, using the last passage that contains its first word."""
        prefix_hashes = self._openings(passages.words)
        positions = np.flatnonzero(self._sieve[to_term_ids(prefix_hashes)])
        texts = np.searchsorted(passages.word_bounds, positions, side="right") - 1
        for position, text, prefix_hash in zip(
            positions.tolist(), texts.tolist(), prefix_hashes[positions].tolist()
        ):
            for length in self._lengths.get(prefix_hash, ()):
                start, stop = passages.word_bounds[text : text + 2]
                for item_idx in self._numbers.get(
                    passages.words[position:stop][:length].tobytes(), ()
                ):
                    passage_start, passage_stop = np.searchsorted(
                        passages.text, [text, text + 1]
                    )
                    yield min(
                        passage_start + (position - start) // stride, passage_stop - 1
                    ), item_idx

    def _openings(self, words: np.ndarray) -> np.ndarray:
        num_windows = max(0, len(words) - self._width + 1)
        shifted = (words[shift : shift + num_windows] for shift in range(self._width))
        return reduce(lambda acc, word: acc * np.uint64(GOLDEN) + word, shifted)


class BenchmarkIndex:
    """A search index for one block of benchmark items, holding their embeddings and the words needed to verify matches."""

    def __init__(
        self,
        rows: list[Row],
        block: DataFrame,
        corpus: DataFrame,
        idf: np.ndarray,
        settings: LeakSettings,
    ) -> None:
        self._idf = idf
        self._settings = settings
        self._alphabet = build_case_fold_table(WORD_CATEGORIES)
        item_passages = Passages(
            [row.text for row in rows], self._alphabet, settings.max_words
        )
        answer_passages = Passages(
            [row.answer for row in rows], self._alphabet, settings.max_words
        )
        item_words, answer_words = (
            np.split(p.words, p.word_bounds[1:-1])
            for p in (item_passages, answer_passages)
        )
        self._items = [
            BenchmarkItem(rows[i].item_id, item_words[i], answer_words[i])
            for i in item_passages.text
        ]
        vocabulary = np.unique(to_term_ids(item_passages.words))
        training_df = corpus.union(block)
        self._space: LatentSpace = randomised_svd(
            training_df, vocabulary, idf, settings.stride, settings.rank, block
        )
        self._literal = ExactMatchIndex(
            [item.words for item in self._items], settings.min_words
        )

        # Rescale so that an item's projection loss does not lower the cosine similarity of its copies.
        vectors = self._space.embed(item_passages, binary=True)
        scale = item_passages.norms(idf, binary=True) / np.maximum(
            (vectors**2).sum(axis=1), 1e-12
        )
        self._queries = (vectors * scale[:, None]).T.astype(np.float32)
        length_ratio = np.array([len(item.words) for item in self._items]) / (
            2 * settings.stride
        )
        self._floors = (
            settings.min_cosine_share
            * np.sqrt(np.minimum(length_ratio, 1 / length_ratio))
        ).astype(np.float32)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each text."""
        passages = Passages(texts.to_pylist(), self._alphabet, self._settings.stride)
        norms = passages.norms(self._idf, binary=True).astype(np.float32)
        cosines = (
            self._space.embed(passages, binary=True) / norms[:, None]
        ) @ self._queries
        candidates = cosines >= self._floors
        for passage_idx, item_idx in self._literal.find(
            passages, self._settings.stride
        ):
            candidates[passage_idx, item_idx] = True
        leaks = [{} for _ in range(len(texts))]
        for candidate in np.flatnonzero(candidates).tolist():
            passage_idx, item_idx = divmod(candidate, len(self._items))
            text = passages.text[passage_idx]
            start = int(passages.start[passage_idx])
            item = self._items[item_idx]
            words = passages.words[
                passages.word_bounds[text] : passages.word_bounds[text + 1]
            ]
            if match := self._confirm(item, words, start):
                match |= {"cosine": min(1.0, float(cosines[passage_idx, item_idx]))}
                best_match = leaks[text].get(item.item_id, match)
                leaks[text][item.item_id] = max(
                    best_match,
                    match,
                    key=lambda leak: (leak["overlap"], leak["cosine"]),
                )
        return pa.array(
            [list(leaks_by_item.values()) for leaks_by_item in leaks],
            pa.list_(LEAK_ARROW_TYPE),
        )

    def _confirm(
        self, item: BenchmarkItem, words: np.ndarray, start: int
    ) -> dict | None:
        settings = self._settings
        item_length = len(item.words)
        match_window = words[
            max(0, start - item_length) : start + 2 * settings.stride + item_length
        ]
        weights = np.stack([np.ones(item_length), self._idf[to_term_ids(item.words)]])
        is_present = (item.words[:, None] == match_window).any(axis=1)
        if is_present.mean() < min(
            settings.min_overlap, settings.min_overlap_with_answer
        ):
            return None
        overlap = float(
            (
                compute_weighted_lcs(item.words, weights, match_window)
                / weights.sum(axis=1)
            ).min()
        )
        answer_window = words[
            max(0, start - item_length) : start
            + 2 * settings.stride
            + 2 * item_length
            + len(item.answer)
        ]
        has_answer = _contains_phrase(answer_window, item.answer)
        if overlap < (
            settings.min_overlap_with_answer if has_answer else settings.min_overlap
        ):
            return None
        return {
            "item_id": item.item_id,
            "start_word": start,
            "overlap": overlap,
            "has_answer": has_answer,
        }


def _contains_phrase(words: np.ndarray, phrase: np.ndarray) -> bool:
    return 0 < len(phrase) <= len(words) and bool(
        (sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any()
    )


def _iter_leak_columns(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings
) -> Iterator[Column]:
    """Yield one column per benchmark block, listing that block's leaks in `text`.

    Each block's latent space is fitted on the block and all corpus passages, with equal total weight given to both.
    """
    items_df = materialize(_split_benchmark_items(benchmark, settings), "items")
    if not (num_blocks := math.ceil(items_df.count() / settings.block_items)):
        return
    texts = select_id_and_text(docs)
    idf, num_passages = compute_idf(texts, settings.stride)
    for block_id in range(num_blocks):
        block = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        if rows := sorted(block.collect(), key=lambda row: (row.text, row.answer)):
            corpus = texts.select(
                "text", lit(len(rows) / max(1, num_passages)).alias("weight")
            )
            weighted_block = block.select("text", lit(1.0).alias("weight"))
            yield _build_leak_column(
                broadcast_model(
                    docs.sparkSession,
                    BenchmarkIndex(rows, weighted_block, corpus, idf, settings),
                )
            )


def _build_leak_column(index: Broadcast) -> Column:
    return map_texts(
        col("text"),
        lambda texts: index.value.search(texts),
        LEAKS_SCHEMA,
        SEARCH_CHUNK_BYTES,
    )


def _split_benchmark_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Split items into parts of at most `max_words` words and return `item_id`, `text` and `answer` for each part."""
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words"),
        answer.cast("string").alias("answer"),
    )
    num_words = array_size("words").cast("long")
    num_parts = ceil(num_words / settings.max_words)

    def slice_part(part_number: Column) -> Column:
        start, stop = (
            floor(num_words * boundary / num_parts).cast("int")
            for boundary in (part_number - 1, part_number)
        )
        return F.slice("words", start + 1, stop - start)

    exploded_parts = explode(transform(sequence(lit(1), num_parts), slice_part))
    parts_df = items_df.filter(num_words >= settings.min_words).withColumn(
        "words", exploded_parts
    )
    answer = coalesce(
        "answer",
        array_join(
            F.slice("words", -settings.closing_words, settings.closing_words), " "
        ),
    )
    return parts_df.select(
        "item_id", array_join("words", " ").alias("text"), answer.alias("answer")
    ).distinct()
