"""Deobfuscate a DataFrame of texts using a character language model of any size.

A model that fits in one shard is broadcast in full. A larger model is broadcast one shard at a time, and
each text accumulates the surprisals of the n-grams needed to decode it. The output is the same either way,
but each shard costs one pass over the texts and one scratch copy of them.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit

from turnstile.llm.batches import split_batches, map_texts, broadcast_model
from turnstile.llm.char_model import NUM_SLICES, ShardedModel
from turnstile.llm.deobfuscation import Deobfuscator
from turnstile.sources.scratch import materialize, materialized

SURPRISALS_COLUMN = "_surprises"


@dataclass(frozen=True)
class Restorer:
    """A character language model and the broadcast `Deobfuscator` that decodes with it."""

    language_model: ShardedModel
    deobfuscator: Broadcast

    def with_restored(
        self,
        df: DataFrame,
        output_col: str = "text",
        convert: Callable[[list[str]], pa.Array] = pa.array,
        return_type: str = "string",
    ) -> DataFrame:
        """Deobfuscate `text`, apply `convert` and store the result in `output_col` as `return_type`. Nulls count as empty."""
        deobfuscator = self.deobfuscator

        def restore_with_full_model(texts: pa.Array) -> pa.Array:
            return convert(deobfuscator.value.restore(texts.to_pylist()))

        if not self.language_model.is_sharded:
            return df.withColumn(
                output_col, map_texts(col("text"), restore_with_full_model, return_type)
            )

        def restore_row(row: dict) -> str:
            surprisal_by_ngram = dict(
                zip(
                    deobfuscator.value.ngrams(row["text"]),
                    row[SURPRISALS_COLUMN],
                    strict=True,
                )
            )
            return deobfuscator.value.restore([row["text"]], surprisal_by_ngram)[0]

        @arrow_udf(return_type)
        def restore_from_surprisals(texts: pa.Array, surprisals: pa.Array) -> pa.Array:
            chunks = split_batches(
                [pa.record_batch({"text": texts, SURPRISALS_COLUMN: surprisals})]
            )
            return pa.concat_arrays(
                [convert(list(map(restore_row, chunk.to_pylist()))) for chunk in chunks]
            )

        converted = restore_from_surprisals.asNondeterministic()(
            coalesce("text", lit("")), SURPRISALS_COLUMN
        )
        return (
            self._with_surprises(df)
            .withColumn(output_col, converted)
            .drop(SURPRISALS_COLUMN)
        )

    def _with_surprises(self, df: DataFrame) -> DataFrame:
        """Return a materialized copy of `df` with the surprisal of each n-gram from `Deobfuscator.ngrams`."""
        df = df.withColumn(SURPRISALS_COLUMN, array().cast("array<double>"))
        with ExitStack() as stack:
            for shard in self.language_model.parts():
                shard_bc = broadcast_model(df.sparkSession, shard)
                updated_df = df.withColumn(
                    SURPRISALS_COLUMN,
                    _add_shard_surprisals(self.deobfuscator, shard_bc),
                )
                with stack.pop_all():
                    if shard.slices.stop == NUM_SLICES:
                        df = materialize(updated_df, "surprises")
                    else:
                        df = stack.enter_context(materialized(updated_df, "surprises"))
                shard_bc.destroy()
        return df


def build_restorer(model: ShardedModel) -> Restorer:
    """Broadcast a deobfuscator for `model`, including the model itself if it fits in one shard."""
    full_model = None if model.is_sharded else next(model.parts()).model
    return Restorer(
        model,
        broadcast_model(
            model.stored.table.sparkSession,
            Deobfuscator(model.stored.order, full_model),
        ),
    )


def _add_shard_surprisals(deobfuscator: Broadcast, shard_bc: Broadcast) -> Column:
    def accumulate(text: str, totals: list[float]) -> np.ndarray:
        ngrams = deobfuscator.value.packed(deobfuscator.value.ngrams(text))
        return np.subtract(totals or 0.0, np.log(shard_bc.value.probabilities(ngrams)))

    @arrow_udf("array<double>")
    def accumulate_surprisals(texts: pa.Array, surprisals: pa.Array) -> pa.Array:
        return pa.array(
            [
                accumulate(text.as_py(), totals.as_py())
                for text, totals in zip(texts, surprisals)
            ],
            pa.list_(pa.float64()),
        )

    return accumulate_surprisals(coalesce("text", lit("")), SURPRISALS_COLUMN)
