"""Test exact deduplication against an in-memory grouping by normalised text."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_text,
    run_sql,
)
from tests.support import assert_same_rows
from turnstile.llm import plans, statements
from turnstile.llm.exact_dedup import find_exact_duplicates, find_duplicate_fingerprints


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep_id = min(set(ids) - {None}, default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )
    return expected


@pytest.mark.parametrize(("fan_in", "run_entries"), [(2, 50), (4, 500_000)])
def test_groups_are_independent_of_fan_in_and_run_size(spark, fan_in, run_entries):
    text_variants = ["a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "a b", "A b"]
    texts = [
        *text_variants,
        *["hot"] * 130,
        *(random_text(i % 170, 3) for i in range(250)),
    ]
    rows = [*enumerate(texts), (None, "hot"), *EDGE_CASE_ROWS]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), fan_in, run_entries
    )
    assert to_multiset(result_df, *result_df.columns) == brute_force_dedup(rows)


def test_colliding_digests_are_not_merged_when_secondary_hashes_differ(spark):
    digest = bytes(32)
    rows = [(1, digest + bytes(16)), (2, digest + b"\1" * 16), (3, digest + bytes(16))]
    fingerprints_df = spark.createDataFrame(rows, "doc_id long, fingerprint binary")
    assert find_duplicate_fingerprints(fingerprints_df, 2, 10).collect() == [
        (digest + bytes(16), 1, 2)
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []


def test_plan_matches_reference_sql(spark, small_dir):
    expected = run_sql(statements.EXACT_DUPLICATE_GROUPS_SQL, small_dir, "documents")
    assert_same_rows(plans.exact_duplicate_groups(spark, small_dir), expected)
