"""Pipelines that apply each corpus operator to its full table with production settings.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark` and `pages`. Tokenizer files are
loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from turnstile.llm.decontamination import find_leaks
from turnstile.llm.documents import read_corpus_table
from turnstile.llm.exact_dedup import find_exact_duplicates
from turnstile.llm.html_text import extract_text
from turnstile.llm.language_id import train_language_identifier
from turnstile.llm.line_dedup import deduplicate_lines
from turnstile.llm.near_dedup import find_near_duplicates
from turnstile.llm.packing import pack_documents
from turnstile.llm.sketches import Similarity
from turnstile.llm.token_files import read_token_files, write_token_files
from turnstile.llm.toxicity import ToxicityModel, train_toxicity_model
from turnstile.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from turnstile.sources.scratch import create_scratch_folder

DEFAULT_URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 1024


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the trust and distrust scores propagated to its host."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), DEFAULT_URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, length and checksum."""
    token_dir = output_dir or create_scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        token_dir,
        _get_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability, and whether calibration rejects the prediction."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = train_language_identifier(docs.filter(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "cross_entropy",
        (col("lang") != col("closest")).alias("rejected"),
    )


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on `docs`, excluding the held-out labels."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, scored after deobfuscation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = fit_toxicity_model(spark, docs, data_dir).score(docs)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and their positions."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs`, split them into pieces and pack the pieces into training sequences."""
    return pack_documents(
        docs,
        _get_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and table layout."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def _get_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
