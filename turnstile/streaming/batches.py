"""Process streams in micro-batches and maintain counts incrementally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.keyed_table import KeyedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop.

    Unless the session configures a state store provider, RocksDB is used so that state can exceed the heap size.
    """
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_PROVIDER_KEY, None) is None:
        conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        conf.set(
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        )
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process_batch)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def apply_count_deltas(counts: KeyedTable, deltas: DataFrame, commit: int) -> None:
    """Add signed deltas `n` to a table of counts. Reading the state before `commit` makes this idempotent."""
    deltas = deltas.groupBy(*counts.key).agg(F.sum("n").alias("n"))
    previous_df = counts.read(as_of=commit - 1, matching=deltas.drop("n"))
    counts.upsert(
        previous_df.unionByName(deltas).groupBy(*counts.key).agg(F.sum("n").alias("n")),
        commit,
    )
