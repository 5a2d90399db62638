"""Interpolated Kneser-Ney character language models with distributed n-gram counting."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
)

from turnstile.llm.batches import split_batches
from turnstile.llm.symbols import (
    MAX_ORDER,
    SYMBOL_BITS,
    SymbolBatch,
    build_case_fold_table,
    mix_hash64,
)
from turnstile.sources.scratch import materialize, materialized

MAX_NGRAMS = 2_000_000
COUNTING_CHUNK_BYTES = 1 << 21
# Symbol 0 is never used, so packed n-grams of different orders cannot collide and can share one array.
ALPHABET_SIZE = (1 << SYMBOL_BITS) - 1
NUM_SLICES = 256


class HashArray:
    """A read-only map from 64-bit keys to numbers, stored as parallel arrays of sorted hashes and values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        hashes = mix_hash64(keys)
        sort_indices = np.argsort(hashes)
        self.hashes = hashes[sort_indices]
        self.values = values[sort_indices]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up keys by binary search, returning `default` for missing keys."""
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = mix_hash64(keys)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharModel:
    """An n-gram model where P(symbol | context) = weight(n-gram) + backoff(context) * P(symbol | shorter context)."""

    order: int
    weights: HashArray
    backoffs: HashArray

    def probabilities(self, ngrams: np.ndarray, order: int | None = None) -> np.ndarray:
        """Return the probability of each packed n-gram's last symbol given its context. It is never zero."""
        order = self.order if order is None else order
        if order == 0:
            return np.full(len(ngrams), 1 / ALPHABET_SIZE)
        suffixes, inverse = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        contexts = ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)
        lower_order_probs = self.probabilities(suffixes, order - 1)[inverse]
        return (
            self.weights.get(ngrams, 0.0)
            + self.backoffs.get(contexts, 1.0) * lower_order_probs
        )


@dataclass(frozen=True)
class ModelPart:
    """The subset of model `number` needed to score the n-grams in `slices`."""

    number: int
    slices: range
    model: CharModel

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the full model's probability for each n-gram in these slices, and 1 for all others."""
        prev_symbol = (ngrams << SYMBOL_BITS) >> SYMBOL_BITS * (self.model.order - 1)
        in_slices = (prev_symbol % NUM_SLICES >= self.slices.start) & (
            prev_symbol % NUM_SLICES < self.slices.stop
        )
        probabilities = np.ones(len(ngrams))
        probabilities[in_slices] = self.model.probabilities(ngrams[in_slices])
        return probabilities

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits for each n-gram in these slices, and 0 for all others."""
        return -np.log2(self.probabilities(ngrams))


@dataclass(frozen=True)
class ShardedModels:
    """The models with IDs in `numbers`, backed by a table of all their n-grams and loaded one shard at a time.

    Each model is partitioned into slices by the symbol preceding the predicted one. An n-gram shares that symbol
    with all its backoff n-grams except unigrams, which are included in every part, so a part returns exactly
    the full model's probabilities. Slices are packed into shards of up to `shard_ngrams` n-grams; a larger
    slice gets its own shard.
    """

    table: DataFrame
    sizes: dict[int, int]
    order: int
    numbers: range
    shard_ngrams: int

    def shards(self) -> list[range]:
        """Return each shard's range of slice IDs, numbered across all models. There is always at least one shard."""
        bounds = [self.numbers.start * NUM_SLICES]
        stop = self.numbers.stop * NUM_SLICES
        shard_size = 0
        for slice_id in range(bounds[0], stop):
            if (
                (slice_size := self.sizes.get(slice_id, 0))
                and shard_size
                and shard_size + slice_size > self.shard_ngrams
            ):
                bounds.append(slice_id)
                shard_size = 0
            shard_size += slice_size
        return [range(*pair) for pair in pairwise([*bounds, stop])]

    def load(self, shard: range) -> list[ModelPart]:
        """Load a shard and return one part for each model it overlaps."""
        first_model = shard.start // NUM_SLICES
        last_model = (shard.stop - 1) // NUM_SLICES
        shard_filter = col("slice").between(shard.start, shard.stop - 1) | (
            col("context") == 0
        )
        shard_table = (
            self.table.filter(
                col("model").between(first_model, last_model) & shard_filter
            )
            .drop("slice")
            .toArrow()
        )
        model_ids, *columns = (
            column.to_numpy() for column in shard_table.sort_by("ngram").columns
        )
        parts = []
        for model_id in range(first_model, last_model + 1):
            slices = range(
                max(0, shard.start - model_id * NUM_SLICES),
                min(NUM_SLICES, shard.stop - model_id * NUM_SLICES),
            )
            parts.append(
                ModelPart(
                    model_id,
                    slices,
                    _model(
                        self.order,
                        *(values[model_ids == model_id] for values in columns),
                    ),
                )
            )
        return parts


@dataclass(frozen=True)
class ShardedModel:
    """A wrapper around a `ShardedModels` that contains exactly one model."""

    stored: ShardedModels

    @property
    def is_sharded(self) -> bool:
        """Whether the model is too large to load at once."""
        return len(self.stored.shards()) > 1

    def parts(self) -> Iterator[ModelPart]:
        """Yield the model's parts, loading one shard at a time."""
        for shard in self.stored.shards():
            yield from self.stored.load(shard)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each packed n-gram's last symbol given its context. Each call loads every shard."""
        return reduce(
            np.multiply, (part.probabilities(ngrams) for part in self.parts())
        )


def count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams over full texts, returning `model`, `ngram` and `n`. Expects an int `model` and a non-null `text`."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    case_fold_table = build_case_fold_table()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 4 * COUNTING_CHUNK_BYTES):
            for model_id in batch["model"].unique():
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["model"], model_id))],
                    COUNTING_CHUNK_BYTES,
                ):
                    all_ngrams, _ = SymbolBatch(
                        chunk["text"].to_pylist(), case_fold_table
                    ).ngrams(order)
                    ngrams, counts = np.unique(
                        all_ngrams.view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "model": pa.repeat(model_id, len(counts)),
                            "ngram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts_df = texts_df.select("model", "text").mapInArrow(
        count_partition, "model int, ngram long, n long"
    )
    return partial_counts_df.groupBy("model", "ngram").agg(F.sum("n").alias("n"))


def fit_char_models(
    counts_df: DataFrame, num_models: int, order: int, max_ngrams: int = MAX_NGRAMS
) -> list[ShardedModel]:
    """Fit models with `store_char_models` and return them individually, each loading about `max_ngrams` n-grams at a time."""
    models = store_char_models(counts_df, num_models, order, max_ngrams)
    return [
        ShardedModel(replace(models, numbers=range(model_id, model_id + 1)))
        for model_id in models.numbers
    ]


def store_char_models(
    counts_df: DataFrame, num_models: int, order: int, shard_ngrams: int = MAX_NGRAMS
) -> ShardedModels:
    """Fit and store models 0 to `num_models` - 1 from the output of `count_ngrams`. A model with no counts is uniform.

    Lower-order n-grams use continuation counts (the number of distinct preceding symbols), and each
    order's discount is estimated from its numbers of n-grams seen once and twice. No n-grams are pruned;
    they are stored in a scratch table that lasts for the lifetime of the application.
    """
    with materialized(counts_df, "counts") as stored_df, materialized(
        _expand_to_all_orders(stored_df, order), "ngrams"
    ) as ngrams_df:
        n1, n2 = (1 + count_if(col("n") == frequency) for frequency in (1, 2))
        discounts_df = ngrams_df.groupBy("model", "order").agg(
            (n1 / (n1 + 2 * n2)).alias("discount")
        )
        totals_df = ngrams_df.groupBy("model", "context").agg(F.sum("n").alias("total"))
        prev_symbol = expr(
            f"shiftrightunsigned(context, {SYMBOL_BITS} * greatest(`order` - 2, 0))"
        )
        weight = ((col("n") - col("discount")) / col("total")).alias("weight")
        joined_df = ngrams_df.join(totals_df, ["model", "context"]).join(
            broadcast(discounts_df), ["model", "order"]
        )
        sliced_df = joined_df.withColumn(
            "slice", col("model") * NUM_SLICES + prev_symbol % NUM_SLICES
        )
        models_df = materialize(
            sliced_df.select("slice", "model", "ngram", "context", weight), "models"
        )
    return ShardedModels(
        models_df,
        dict(models_df.groupBy("slice").count().collect()),
        order,
        range(num_models),
        shard_ngrams,
    )


def _model(
    order: int, ngrams: np.ndarray, contexts: np.ndarray, weights: np.ndarray
) -> CharModel:
    unique_contexts, inverse = np.unique(contexts.view(np.uint64), return_inverse=True)
    backoffs = np.maximum(1 - np.bincount(inverse, weights), np.finfo(float).eps)
    return CharModel(
        order,
        HashArray(ngrams.view(np.uint64), weights),
        HashArray(unique_contexts, backoffs),
    )


def _expand_to_all_orders(counts_df: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every order from 1 to `order`, each with its `context`."""
    order_dfs = [counts_df.withColumn("order", lit(order))]
    for lower_order in range(order - 1, 0, -1):
        by_suffix = order_dfs[-1].groupBy(
            "model", shiftrightunsigned("ngram", SYMBOL_BITS).alias("ngram")
        )
        order_dfs.append(
            by_suffix.agg(count("*").alias("n")).withColumn("order", lit(lower_order))
        )
    context = expr(f"ngram & (shiftleft(1L, {SYMBOL_BITS} * (`order` - 1)) - 1)")
    return reduce(DataFrame.unionByName, order_dfs).withColumn("context", context)
