"""Test the suffix array against a naive sort, and line deduplication against a brute-force span search."""

import random
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    to_multiset,
    create_documents_df,
    random_text,
)
from turnstile.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from turnstile.llm.suffix_array import SuffixArray


def iter_line_spans(lines, min_lines):
    for start in range(len(lines)):
        for stop in range(start + min_lines, len(lines) + 1):
            yield start, tuple(lines[start:stop])


def brute_force_dedup(texts, min_chars, min_lines):
    span_counts = Counter(
        span
        for text in texts
        for _, span in iter_line_spans(text.split("\n"), min_lines)
    )
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start, span in iter_line_spans(lines, min_lines):
            duplicate_chars = (span_counts[span] - 1) * sum(
                len(line) + 1 for line in span if line.strip()
            )
            if (
                span in seen
                and max(sum(len(line) + 1 for line in span), duplicate_chars)
                >= min_chars
            ):
                removed_indices.update(range(start, start + len(span)))
            seen.add(span)
        results.append(
            (
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return results


def test_suffix_array_ranks_and_lcps_match_naive_sort(spark):
    rng = random.Random(4)
    base = rng.choices([-(2**62), 5, 2**62], k=14)
    sequences = [
        base,
        base,
        [*base[:11], 7],
        base[3:],
        [5] * 16,
        [5],
        *(rng.choices([5, 7], k=9) for _ in range(12)),
    ]
    rows = [
        (doc, pos, (symbol,), 0, len(seq))
        for doc, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    suffix_array = SuffixArray(
        spark.createDataFrame(
            rows, "doc int, at int, symbol struct<high long>, start int, stop int"
        )
    )

    sorted_suffixes = sorted(tuple(sequences[doc][pos:]) for doc, pos, *_ in rows)
    expected_ranks = Counter(
        (doc, pos, bisect_left(sorted_suffixes, tuple(sequences[doc][pos:])))
        for doc, pos, *_ in rows
    )
    assert to_multiset(suffix_array.suffixes, "doc", "at", "rank") == expected_ranks
    adjacent_pairs = enumerate(zip([(), *sorted_suffixes], sorted_suffixes))
    expected_lcps = Counter(
        (rank, len(commonprefix(pair)))
        for rank, pair in adjacent_pairs
        if pair[0] != pair[1]
    )
    assert to_multiset(suffix_array.entries, "rank", "lcp") == expected_lcps


@pytest.mark.parametrize(
    ("min_chars", "min_lines"), [(20, 1), (1, 3), (60, 2), (250, 1)]
)
def test_removes_only_later_occurrences_of_duplicate_spans(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    common_lines = ["", "a", "bb", "a middling one", "a line that is long enough alone"]
    texts = [
        "\n".join(
            rng.choice(common_lines) if rng.random() < 0.9 else str(rng.random())
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(70)
    ]
    texts += [texts[3], "\n".join(["same"] * 15)]
    result_df = deduplicate_lines(
        create_documents_df(spark, list(enumerate(texts))), min_chars, min_lines
    )
    assert_no_python_udfs(result_df)
    rows = sorted(result_df.collect())
    assert [(row.text, row.n_removed) for row in rows] == brute_force_dedup(
        texts, min_chars, min_lines
    )
    assert all(span.source_doc_id <= row.doc_id for row in rows for span in row.removed)
    assert rows[-1].removed == [(1, 14, len(texts) - 1)]


def test_removes_frequent_short_line_but_keeps_rare_lines_and_paragraph_breaks(spark):
    # The footer and the short replies are synthetic.
    bodies = [f"opening {n}\n\nclosing {n}" for n in range(3000)]
    texts = [f"{body}\nAll rights reserved." for body in bodies]
    rare_line_texts = [f"question {n}\nYes.\nanswer {n}" for n in range(3)]
    rows = sorted(
        deduplicate_lines(
            create_documents_df(spark, list(enumerate(texts + rare_line_texts)))
        ).collect()
    )
    assert [row.text for row in rows] == [texts[0], *bodies[1:], *rare_line_texts]
    assert {span.source_doc_id for row in rows for span in row.removed} == {0}


def test_drops_fully_duplicated_document_and_keeps_edge_case_rows(spark):
    passage = random_text("passage", 60)
    rows = [
        (1, f"start\n{passage}"),
        (2, f"{passage}\nend"),
        (3, passage),
        (None, f"unnamed\n{passage}"),
    ]
    docs = create_documents_df(spark, rows + EDGE_CASE_ROWS)
    deduplicated_df = drop_repeated_lines(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [rows[0], (2, "end"), (None, "unnamed"), *EDGE_CASE_ROWS]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert deduplicate_lines(no_docs).collect() == []
