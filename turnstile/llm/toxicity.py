"""Toxicity scoring for deobfuscated text.

Texts are scored by a noisy-OR model whose features ("cues") are words and character 5-grams within
words. Each feature occurrence has an independent probability of making the text toxic, so a few
insults are not diluted by a long text, and length alone does not raise the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from turnstile.llm.batches import split_batches
from turnstile.llm.char_model import MAX_NGRAMS, count_ngrams, fit_char_models
from turnstile.llm.documents import select_id_and_text
from turnstile.llm.restoring import Restorer, build_restorer
from turnstile.llm.symbols import (
    GAP,
    GOLDEN,
    STIR_ONE,
    SymbolBatch,
    build_case_fold_table,
)
from turnstile.sources.scratch import materialize, materialized

LANGUAGE_MODEL_ORDER = 3
MAX_EXAMPLES = 20_000
MAX_FEATURES = 50_000
MAX_POSTINGS = 2_000_000
# More toxic examples yield more spurious features, so the likelihood ratio must reach (n_toxic + 1) to this power.
EVIDENCE_EXPONENT = 1.5
# Smoothing pseudocount of clean occurrences added to each feature.
PRIOR_CLEAN_OCCURRENCES = 0.25
EM_ITERATIONS = 300
MIN_FEATURE_PROBABILITY = 1e-3
PREFILTER_BITS = 20


class FeatureIndex:
    """A sorted set of feature hashes, with a prefilter that skips the binary search for most lookups."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._letters = build_case_fold_table()
        self._sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self._sieve[hashes >> (64 - PREFILTER_BITS)] = True

    def find(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the index into the sorted `hashes` for each feature occurrence."""
        symbols = SymbolBatch(texts, self._letters)
        hashes, positions = _extract_features(symbols)
        candidates = np.flatnonzero(self._sieve.take(hashes >> (64 - PREFILTER_BITS)))
        feature_idx = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[feature_idx] == hashes[candidates]
        return symbols.text_of(positions[candidates[is_match]]), feature_idx[is_match]


@dataclass(frozen=True)
class ToxicityModel(Restorer):
    """A deobfuscator plus noisy-OR features, their probabilities, and the base probability for texts with no features."""

    cues: FeatureIndex
    chances: np.ndarray
    base_chance: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 for each row. Null or empty texts score `base_chance`."""
        return self._with_score(select_id_and_text(docs), "score").select(
            "doc_id", "score"
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of `docs` that score below the threshold, unchanged and without a shuffle."""
        return (
            self._with_score(docs, "_toxicity")
            .filter(col("_toxicity") < threshold)
            .drop("_toxicity")
        )

    def restore(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the deobfuscated `text` used for scoring."""
        return self.with_restored(select_id_and_text(docs))

    def _with_score(self, docs: DataFrame, output_col: str) -> DataFrame:
        features = self.cues
        log_clean_probs = np.log1p(-self.chances)
        base_prob = self.base_chance

        def score_texts(texts: list[str]) -> pa.Array:
            text_idx, feature_idx = features.find(texts)
            return pa.array(
                _noisy_or(text_idx, log_clean_probs[feature_idx], base_prob, len(texts))
            )

        return self.with_restored(docs, output_col, score_texts, "double")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = MAX_NGRAMS,
) -> ToxicityModel:
    """Train the character model on all of `docs`, and the noisy-OR model on `labels` (`doc_id`, `toxic`).

    Features are fitted on at most `max_examples` labelled documents, sampled by a hash of their ids. Null
    labels are ignored, texts are deduplicated, and conflicting labels resolve to toxic. With no
    toxic examples, every score stays below 0.5. The character model keeps every n-gram and is
    loaded in chunks of about `max_ngrams`.
    """
    texts = select_id_and_text(docs)
    ngram_counts = count_ngrams(texts.withColumn("model", lit(0)), LANGUAGE_MODEL_ORDER)
    [language_model] = fit_char_models(
        ngram_counts, 1, LANGUAGE_MODEL_ORDER, max_ngrams
    )
    restorer = build_restorer(language_model)

    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    matched_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sample = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples), "sample"
    )
    distinct_texts = (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    restored = restorer.with_restored(
        distinct_texts.select("toxic", xxhash64("text").alias("example"), "text")
    )
    with materialized(restored, "examples") as examples:
        return ToxicityModel(
            language_model, restorer.deobfuscator, *_fit_noisy_or(examples)
        )


def _extract_features(symbols: SymbolBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of all words and all character 5-grams with no interior space."""
    in_word = symbols.units > GAP
    ngram_starts = np.flatnonzero(in_word[1:-3] & in_word[2:-2] & in_word[3:-1])
    ngram_hashes = (
        symbols.quads()[ngram_starts] * np.uint64(GOLDEN)
        + symbols.units[4:][ngram_starts]
    ) * np.uint64(STIR_ONE)
    word_hashes, word_starts = symbols.words()
    return np.concatenate([ngram_hashes, word_hashes]).view(np.int64), np.concatenate(
        [ngram_starts, word_starts]
    )


def _noisy_or(
    text_idx: np.ndarray, log_clean_probs: np.ndarray, base_prob: float, n_texts: int
) -> np.ndarray:
    return -np.expm1(
        np.log1p(-base_prob) + np.bincount(text_idx, log_clean_probs, n_texts)
    )


def _select_candidate_features(
    examples: DataFrame, n_toxic: int, toxic_fraction: float
) -> pa.Table:
    """Select the features most strongly associated with toxic texts, within the limits on data collected to the driver.

    Features are ranked by log-likelihood ratio against a null hypothesis that their toxic rate equals the fraction
    of characters in toxic texts. A significance threshold keeps out rare words from a few mislabelled texts.
    """
    fold_table = build_case_fold_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            symbols = SymbolBatch(chunk["text"].to_pylist(), fold_table)
            hashes, positions = _extract_features(symbols)
            features, feature_idx, occurrences = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            pairs, _ = np.unique(
                feature_idx * len(chunk) + symbols.text_of(positions),
                return_counts=True,
            )
            feature_idx, text_idx = np.divmod(pairs, len(chunk))
            toxic_count = np.bincount(
                feature_idx, chunk["toxic"].to_numpy()[text_idx]
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "cue": features,
                    "occurrences": occurrences,
                    "texts": np.bincount(feature_idx),
                    "toxic": toxic_count,
                }
            )

    sums = [F.sum(name).alias(name) for name in ("occurrences", "texts", "toxic")]
    counts = (
        examples.mapInArrow(
            count_features, "cue long, occurrences long, texts long, toxic long"
        )
        .groupBy("cue")
        .agg(*sums)
    )
    toxic_count = col("toxic")
    clean_count = col("texts") - col("toxic")
    class_stats = (toxic_count, toxic_fraction), (clean_count, 1 - toxic_fraction)
    llr = sum(
        zeroifnull(observed * log(try_divide(observed, prior * col("texts"))))
        for observed, prior in class_stats
    )
    significant = counts.filter(
        (toxic_count > clean_count + 1)
        & (llr >= EVIDENCE_EXPONENT * math.log1p(n_toxic))
    )
    top_features = significant.orderBy(llr.desc(), "cue").limit(MAX_FEATURES).toArrow()
    return top_features.filter(
        np.cumsum(top_features["toxic"].to_numpy()) <= MAX_POSTINGS
    ).sort_by("cue")


def _fit_noisy_or(examples: DataFrame) -> tuple[FeatureIndex, np.ndarray, float]:
    """Fit a sparse noisy-OR model by expectation-maximisation, then prune low-probability features."""
    text_length = length("text") + 1
    fraction_expr = try_divide(F.sum(text_length * col("toxic")), F.sum(text_length))
    n_examples, n_toxic, toxic_fraction = examples.agg(
        count("*"), count_if(col("toxic") == 1), fraction_expr
    ).first()
    candidates = _select_candidate_features(examples, n_toxic, toxic_fraction or 0.0)
    features = FeatureIndex(candidates["cue"].to_numpy())

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            text_idx, feature_idx = features.find(chunk["text"].to_pylist())
            yield pa.record_batch(
                {"example": chunk["example"].take(text_idx), "cue": feature_idx}
            )

    occurrences = examples.filter("toxic = 1").mapInArrow(
        find_occurrences, "example long, cue long"
    )
    postings = occurrences.groupBy("example", "cue").count().toArrow()
    example_ids, feature_idx, counts = (
        column.to_numpy()
        for column in postings.sort_by("cue").sort_by("example").columns
    )
    text_idx = np.unique(example_ids, return_inverse=True)[1]
    smoothed_totals = candidates["occurrences"].to_numpy() + PRIOR_CLEAN_OCCURRENCES
    probs = np.full(len(smoothed_totals), 0.01)
    base_prob = 0.01
    for _ in range(EM_ITERATIONS):
        inverse_scores = 1 / _noisy_or(
            text_idx, counts * np.log1p(-probs)[feature_idx], base_prob, n_toxic
        )
        probs = (
            probs
            * np.bincount(feature_idx, counts * inverse_scores[text_idx], len(probs))
            / smoothed_totals
        )
        base_prob = (base_prob * inverse_scores.sum() + 0.1) / (n_examples + 1)
    keep_mask = probs >= MIN_FEATURE_PROBABILITY
    return FeatureIndex(features.hashes[keep_mask]), probs[keep_mask], float(base_prob)
