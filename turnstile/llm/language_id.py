"""Identify a text's language by selecting the character n-gram model with the lowest cross-entropy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    exp,
    explode,
    get,
    lit,
    log,
    percentile_approx,
    pmod,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from turnstile.llm.batches import map_texts, sizes_to_offsets, broadcast_model
from turnstile.llm.char_model import (
    COUNTING_CHUNK_BYTES,
    MAX_NGRAMS,
    ModelPart,
    ShardedModels,
    count_ngrams,
    store_char_models,
)
from turnstile.llm.documents import select_id_and_text
from turnstile.llm.symbols import SymbolBatch, build_case_fold_table
from turnstile.sources.scratch import materialize, materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CALIBRATION_FOLDS = 10
INVERSE_TEMPERATURE_GRID = (1.0, 0.25, 0.5, 2.0, 4.0, 8.0)
LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one Kneser-Ney model per language, plus calibration parameters.

    `ceilings` holds the per-language cross-entropy thresholds above which a prediction is rejected.
    `sharpness` is the inverse temperature of the softmax that converts cross-entropies to probabilities.
    """

    languages: Sequence[str]
    models: ShardedModels | None
    ceilings: Sequence[float]
    sharpness: float

    def identify(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Predict the language of each document.

        Returns `doc_id`, the best-matching language `closest`, its `cross_entropy` in bits per symbol,
        its probability `score`, and `lang`. `lang` equals `closest`, or "und" if the score is below
        `min_score` or the cross-entropy exceeds the language's threshold. If the text is null or has no
        letters, or no languages were trained, both columns are "und", with score 0 and null cross-entropy.
        """
        scored_df = _with_entropies(select_id_and_text(docs), self.models)
        min_entropy = when(col("text").rlike(LETTER_PATTERN), array_min("entropies"))
        best_index = array_position("entropies", min_entropy).cast("int") - 1
        closest = get(
            lit([*self.languages, UNDETERMINED]),
            coalesce(best_index, lit(len(self.languages))),
        )
        score = coalesce(exp(-_log_loss(min_entropy, self.sharpness)), lit(0.0))
        is_accepted = (score >= min_score) & (
            min_entropy <= get(lit([*self.ceilings, math.inf]), best_index)
        )
        return scored_df.select(
            "doc_id",
            closest.alias("closest"),
            min_entropy.alias("cross_entropy"),
            score.alias("score"),
            when(is_accepted, closest).otherwise(UNDETERMINED).alias("lang"),
        )


def train_language_identifier(
    examples: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.01,
    max_ngrams: int = MAX_NGRAMS,
) -> LanguageIdentifier:
    """Train a language identifier on rows with a non-null `lang` and at least one letter in `text`.

    About 10% of texts are held out for calibration, split by content hash so duplicates stay in the
    same fold. Calibration selects the inverse temperature that minimises log loss, and thresholds that
    reject `false_rejection_rate` of each language's own texts. Languages with too few texts to estimate
    that rate get no threshold. The final models are trained on all texts without n-gram pruning. Each
    worker holds about `max_ngrams` n-grams at a time, so larger models require extra passes over the data.
    """
    valid_df = examples.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    languages = sorted(
        row.lang
        for row in valid_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages.")
    if not (n_languages := len(languages)):
        return LanguageIdentifier([], None, [], INVERSE_TEMPERATURE_GRID[0])

    lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
    is_holdout = pmod(xxhash64("text"), lit(CALIBRATION_FOLDS)) == 0
    counts_df = count_ngrams(
        valid_df.withColumn(
            "model", when(is_holdout, lang_index).otherwise(lang_index + n_languages)
        ),
        order,
    )
    # Calibration models (ids >= `n_languages`) exclude the holdout set; their counts also feed the final models (lower ids).
    exploded_df = counts_df.withColumn(
        "model", explode(array_distinct(array("model", col("model") % n_languages)))
    )
    totals_df = exploded_df.groupBy("model", "ngram").agg(F.sum("n").alias("n"))
    models = store_char_models(totals_df, 2 * n_languages, order, max_ngrams)

    holdout_df = _with_entropies(
        valid_df.where(is_holdout),
        replace(models, numbers=range(n_languages, 2 * n_languages)),
    )
    label_entropy = col("entropies")[col("language")]
    with materialized(
        holdout_df.select(lang_index.alias("language"), "length", "entropies"),
        "calibration",
    ) as scored_df:
        losses = [
            F.sum(_log_loss(label_entropy, inverse_temperature))
            for inverse_temperature in INVERSE_TEMPERATURE_GRID
        ]
        threshold = when(
            count("*") * false_rejection_rate >= 1,
            percentile_approx(label_entropy, 1 - false_rejection_rate),
        )
        stats = (
            scored_df.groupBy("language")
            .agg(threshold.alias("ceiling"), array(*losses).alias("losses"))
            .collect()
        )
    thresholds = {row.language: row.ceiling for row in stats}
    inverse_temperature = INVERSE_TEMPERATURE_GRID[
        np.argmin(np.sum([row.losses for row in stats], axis=0))
    ]
    final_models = replace(models, numbers=range(n_languages))
    return LanguageIdentifier(
        languages,
        final_models,
        [thresholds.get(i) or math.inf for i in range(n_languages)],
        inverse_temperature,
    )


def compute_cross_entropies(
    symbols: SymbolBatch, parts: Sequence[ModelPart], model_ids: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's symbol count and the contribution of `parts` to its bits per symbol under each model."""
    ngrams, lengths = symbols.ngrams(parts[0].model.order if parts else 1)
    codes, unique_ngrams = pd.factorize(ngrams)
    non_empty = lengths > 0
    entropies = np.zeros((len(lengths), len(model_ids)))
    for part in parts:
        bits = np.add.reduceat(
            part.bits(unique_ngrams).take(codes),
            sizes_to_offsets(lengths[non_empty])[:-1],
        )
        entropies[non_empty, model_ids.index(part.number)] = bits / lengths[non_empty]
    return lengths, entropies


def _with_entropies(df: DataFrame, models: ShardedModels | None) -> DataFrame:
    """Add `length` and `entropies` columns in one pass per model shard, keeping only one shard in memory at a time."""
    spark = df.sparkSession
    if models is None:
        return _add_shard_entropies(df, broadcast_model(spark, []), range(0))
    *earlier_shards, last_shard = models.shards()
    with ExitStack() as stack:
        for shard in earlier_shards:
            parts = broadcast_model(spark, models.load(shard))
            scored_df = _add_shard_entropies(df, parts, models.numbers)
            with stack.pop_all():
                if shard == earlier_shards[-1]:
                    df = materialize(scored_df, "entropies")
                else:
                    df = stack.enter_context(materialized(scored_df, "entropies"))
            parts.destroy()
    return _add_shard_entropies(
        df, broadcast_model(spark, models.load(last_shard)), models.numbers
    )


def _add_shard_entropies(
    df: DataFrame, parts: Broadcast, model_ids: range
) -> DataFrame:
    case_fold_table = build_case_fold_table()

    def score_batch(texts: pa.Array) -> pa.Array:
        lengths, entropies = compute_cross_entropies(
            SymbolBatch(texts.to_pylist(), case_fold_table), parts.value, model_ids
        )
        columns = [lengths, pa.array(entropies.tolist(), pa.list_(pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["length", "entropies"])

    shard_scores = map_texts(
        col("text"),
        score_batch,
        "length long, entropies array<double>",
        COUNTING_CHUNK_BYTES,
    )
    entropies = col("measured.entropies")
    if "entropies" in df.columns:
        entropies = zip_with("entropies", entropies, lambda acc, x: acc + x)
    output_columns = {"length": col("measured.length"), "entropies": entropies}
    return (
        df.withColumn("measured", shard_scores)
        .withColumns(output_columns)
        .drop("measured")
    )


def _log_loss(entropy: Column, inverse_temperature: float) -> Column:
    """Return the negative log-softmax over languages.

    Logits scale with the square root of the text length because characters are not independent.
    """
    scale = inverse_temperature * sqrt("length")
    min_entropy = array_min("entropies")
    sum_exp = aggregate(
        "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
    )
    return log(sum_exp) + scale * (entropy - min_entropy)
