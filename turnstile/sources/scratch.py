"""Materialize intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from turnstile.sources import files

# Wide match-level tables are about 20% smaller with this codec than with Spark's default.
COMPACT_CODEC = "zstd"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a new folder under `spark.checkpoint.dir`. It is removed when the application ends."""
    return _create_temp_folder(spark, label).path


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss, supports column pruning, and gives
    Spark accurate size statistics for join planning.
    """
    return _store(rows, _create_temp_folder(rows.sparkSession, label), None, codec)


@contextmanager
def materialized(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on exit so that loops do not accumulate scratch tables.

    Filters on the `partition_by` column benefit from partition pruning.
    """
    folder = _create_temp_folder(rows.sparkSession, label)
    try:
        yield _store(rows, folder, partition_by, codec)
    finally:
        folder.remove()


def _create_temp_folder(spark: SparkSession, label: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, _get_scratch_root(spark), f"turnstile-{label}")


def _store(
    rows: DataFrame,
    folder: files.TemporaryFolder,
    partition_by: str | None,
    codec: str | None,
) -> DataFrame:
    rows.write.parquet(
        f"{folder.path}/rows", partitionBy=partition_by, compression=codec
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
