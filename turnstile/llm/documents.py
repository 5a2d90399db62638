"""Shared helpers for reading, projecting and keying document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from turnstile.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts with the same ID. It sorts by ID, nulls last."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("version"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's key as `doc` and its columns nested in the struct `row`, to avoid name collisions in joins."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))
