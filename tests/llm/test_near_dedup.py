"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    random_text,
    run_sql,
    words,
)
from tests.support import assert_same_rows
from turnstile.llm import near_dedup, plans, statements
from turnstile.llm.components import connected_components
from turnstile.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from turnstile.llm.sketches import Similarity


def apply_random_edits(tokens, seed, num_edits):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"edit{rng.random()}"
    return edited_tokens


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
    } - {()}


def brute_force_dedup(rows, threshold_pct):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= threshold_pct * len(shingle_sets[i] | shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    expected = Counter()
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        keep_id = min(
            {row[0] for row, row_label in zip(rows, labels) if row_label == label}
            - {None},
            default=None,
        )
        expected[doc_id, len(doc_shingles), keep_id, doc_id == keep_id] += 1
    return expected


def test_clusters_match_brute_force_with_small_block_size(spark):
    edit_chain = [words("chain", 80)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    variants = [
        apply_random_edits(words("cloud", 120), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    shared_prefix_docs = [
        words("frame", 40) + words(seed, 1 + seed % 30) for seed in range(60)
    ]
    boundary_cases = [
        words("exact", 24),
        words("exact", 21),
        words("below", 23),
        words("below", 20),
    ]
    texts = [
        *map(" ".join, edit_chain + variants + shared_prefix_docs + boundary_cases),
        "Two words",
        "two\nWORDS",
        "two words more",
    ]
    texts += [
        "É",
        "é",
        "la " * 9,
        "la " * 5,
        "la " * 4,
        *[random_text("copy", 50)] * 40,
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), Similarity(85), block_size=8
    )
    assert to_multiset(result_df, *result_df.columns) == brute_force_dedup(rows, 85)


def test_keeps_one_row_per_cluster_without_all_pairs_search_of_large_cluster(
    spark, monkeypatch
):
    visit_counts = []

    def visits_spy(*args, original_visits=near_dedup._visits):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(near_dedup, "BLOCK_SIZE", 16)
    monkeypatch.setattr(near_dedup, "_visits", visits_spy)
    cluster_rows = [
        (seed, " ".join(apply_random_edits(words("crowd", 150), seed, 1)))
        for seed in range(400)
    ]
    docs = create_documents_df(spark, cluster_rows + EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {cluster_rows[0], *EDGE_CASE_ROWS}
    )
    assert visit_counts[0] < len(cluster_rows)


def test_similarity_estimate_counts_shared_values_in_union_sketch():
    similarity = Similarity(sketch_size=16)
    rng = np.random.default_rng(0)
    sketches = [sorted(rng.choice(40, 16, replace=False).tolist()) for _ in range(200)]
    matrix = similarity.stack(pa.chunked_array([sketches]))
    shared_counts = [
        len(set(sorted({*sketches[0], *other})[:16]) & {*sketches[0]} & {*other})
        for other in sketches
    ]
    assert list(similarity.plausible(matrix[0], matrix, 5)) == [
        count >= 5 for count in shared_counts
    ]


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="too small"):
        Similarity(percent=30, sketch_size=16).least_shared()


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(100, 164), 64)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((50, leaf) for leaf in range(40)),
        (7, 7),
        (999, 999),
    ]
    roots = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(101, 164), 100) | dict.fromkeys(
        [*range(1, 40), 50], 0
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_plan_matches_reference_sql(spark, small_dir):
    expected = run_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, small_dir, "documents")
    assert_same_rows(plans.near_duplicate_groups(spark, small_dir), expected)
