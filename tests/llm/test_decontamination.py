"""Test the latent space against a dense SVD, and leak detection against a brute-force search."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    read_sample_rows,
    with_colliding_columns,
    words,
)
from turnstile.llm import decontamination, latent, plans
from turnstile.llm.decontamination import (
    LeakSettings,
    compute_weighted_lcs,
    drop_contaminated,
    find_leaks,
)
from turnstile.llm.latent import Passages
from turnstile.llm.symbols import build_case_fold_table

VOCABULARY = words("vocabulary", 4000)
BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def sample_zipf_words(seed, count):
    """Sample words from a Zipf distribution to mimic natural-language word frequencies."""
    return random.Random(seed).choices(
        VOCABULARY, [1 / rank for rank in range(3, 4003)], k=count
    )


def reference_lcs(left, right):
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        prev_lengths = list(lengths)
        for j, right_word in enumerate(right):
            lengths[j + 1] = max(
                lengths[j],
                prev_lengths[j + 1],
                prev_lengths[j] + (left_word == right_word),
            )
    return lengths[-1]


def test_weighted_lcs_with_unit_weights_matches_reference():
    rng = np.random.default_rng(0)
    for _ in range(100):
        left = rng.integers(6, size=rng.integers(1, 12))
        right = rng.integers(9, size=rng.integers(20))
        assert compute_weighted_lcs(
            left, np.ones((1, len(left))), right
        ) == reference_lcs(left, right)


def test_randomised_svd_approximates_exact_singular_values(spark):
    texts = [
        " ".join(sample_zipf_words(seed % 9, 8) + sample_zipf_words(seed, seed % 5))
        for seed in range(120)
    ]
    texts_df = create_documents_df(spark, list(enumerate(texts))).select(
        "text", lit(1.0).alias("weight")
    )
    passages = Passages(texts, build_case_fold_table(latent.WORD_CATEGORIES), 4)
    vocabulary = np.unique(latent.to_term_ids(passages.words))
    counts = (passages.sorted_terms()[0][:, :, None] == vocabulary).sum(axis=1)

    idf, total = latent.compute_idf(texts_df, 4)
    assert idf[vocabulary] == pytest.approx(
        np.log1p((1 + total) / (1 + (counts > 0).sum(axis=0)))
    )
    norms = np.linalg.norm(counts * idf[vocabulary], axis=1)
    assert passages.norms(idf) == pytest.approx(norms, rel=1e-5)

    singular_values = np.linalg.svd(
        counts * idf[vocabulary] / norms[:, None], compute_uv=False
    )[:10]
    embeddings = (
        latent.randomised_svd(texts_df, vocabulary, idf, 4, rank=10).embed(passages)
        / norms[:, None]
    )
    assert np.linalg.norm(embeddings, axis=0) == pytest.approx(
        singular_values, rel=0.02
    )


def test_finds_copies_and_paraphrases_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(5)
    items = [sample_zipf_words(f"item {n}", 14 + n % 45) for n in range(60)]
    texts = [sample_zipf_words(f"clean {n}", 150) for n in range(150)]
    for i in range(90):
        paraphrase = list(items[i % 60])
        for pos in rng.sample(range(len(paraphrase)), len(paraphrase) * (i % 3) // 10):
            paraphrase[pos] = rng.choice(["", "otherwise", "put differently"])
        pos = rng.randrange(150)
        texts[i][pos:pos] = " ".join(paraphrase).split()
    texts[100][20:20] = items[0][:5]

    docs = create_documents_df(
        spark, [(n, ", ".join(text).title()) for n, text in enumerate(texts)]
    )
    benchmark_df = spark.createDataFrame(
        [(n, " ".join(item)) for n, item in enumerate(items)], ["item_id", "text"]
    )
    rows = find_leaks(
        docs, benchmark_df, LeakSettings(rank=24, block_items=30)
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if len({*item} & {*text}) > 0.5 * len({*item})
        and reference_lcs(item, text) >= 0.75 * len(item)
    }
    assert (
        len(expected) == 90
        and actual <= expected
        and len(actual) >= 0.95 * len(expected)
    )


def test_drops_loose_paraphrase_only_with_answer_and_keeps_edge_case_rows(spark):
    question = words("question", 20)
    essay = words("essay", 300)
    paraphrase = " ".join(
        "other" if pos % 5 < 2 else word for pos, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty two"),
        (2, " ".join(essay), None),
        (3, None, "x"),
        (4, "12", None),
    ]
    benchmark_df = with_colliding_columns(
        spark.createDataFrame([*items, items[0], (None, "", "")], BENCHMARK_SCHEMA)
    )
    clean_rows = [(1, f"{paraphrase} is not known"), *EDGE_CASE_ROWS]
    docs = create_documents_df(
        spark,
        [*clean_rows, (2, f"{paraphrase} is forty-two"), (3, " ".join(essay[100:230]))],
    )
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert decontaminated_df.columns == docs.columns
    assert to_multiset(decontaminated_df, "doc_id", "text") == Counter(clean_rows)


def test_finds_short_item_surrounded_by_repeated_word_from_another_item(spark):
    # The benchmark items and the surrounding noise are synthetic.
    short_item = words("short", 8)
    other_item = words("other", 20)
    paraphrase = [*short_item[:3], "otherwise", *short_item[3:]]
    texts = [
        [other_item[n]] * (20 + n)
        + (paraphrase if n % 2 else short_item)
        + [other_item[n]] * 40
        for n in range(16)
    ]
    texts += [sample_zipf_words(f"clean {n}", 100) for n in range(100)]
    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(short_item), None), (2, " ".join(other_item), None)],
        BENCHMARK_SCHEMA,
    )
    actual = {
        (row.doc_id, leak.item_id)
        for row in find_leaks(docs, benchmark_df).collect()
        for leak in row.leaks
    }
    assert actual == {(n, 1) for n in range(16)}


def test_finds_exact_copy_of_common_words_among_rare_words(spark):
    item = words("common", 5)
    texts = [
        words(f"before {n}", n) + item + words(f"after {n}", 40 - n) for n in range(41)
    ]
    texts += [item[::-1]] * 400
    docs = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    leaks_df = find_leaks(
        docs, spark.createDataFrame([(1, " ".join(item), None)], BENCHMARK_SCHEMA)
    )
    assert {row.doc_id for row in leaks_df.filter("contaminated").collect()} == set(
        range(41)
    )


def test_empty_benchmark_or_corpus_has_no_leaks(spark, no_docs, odd_docs):
    assert to_multiset(
        find_leaks(odd_docs, spark.createDataFrame([], BENCHMARK_SCHEMA)),
        "contaminated",
    ) == {(False,): len(EDGE_CASE_ROWS)}
    assert (
        find_leaks(
            no_docs, spark.createDataFrame([(1, "a b c d e f", None)], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_plan_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [row["text"] for row in read_sample_rows(medium_dir, "benchmark")]
    doc_rows = read_sample_rows(medium_dir, "documents")
    expected = Counter(
        (row["doc_id"], any(item in row["text"] for item in items)) for row in doc_rows
    )
    assert (
        to_multiset(plans.benchmark_leaks(spark, medium_dir), "doc_id", "contaminated")
        == expected
    )


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    input_counts = []

    def svd_spy(texts_df, *args):
        input_counts.append(texts_df.count())
        return latent.randomised_svd(texts_df, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    docs = spark.range(45_000).selectExpr(
        "id AS doc_id", "concat('note ', id, ' of the day') AS text"
    )
    find_leaks(
        docs,
        spark.createDataFrame(
            [(1, "which is the longest day of the year", None)], BENCHMARK_SCHEMA
        ),
    )
    assert input_counts == [45_001]


@pytest.mark.parametrize("known", [0, 30])
def test_transposed_product_matches_dense_product(known):
    passages = Passages(
        [" ".join(sample_zipf_words(seed, seed * 7)) for seed in range(40)],
        build_case_fold_table(latent.WORD_CATEGORIES),
        4,
    )
    terms, frequencies = np.unique(
        latent.to_term_ids(passages.words), return_counts=True
    )
    vocabulary = terms[np.argsort(-frequencies)[:known]]
    term_to_row = np.zeros(latent.PADDING_TERM_ID + 1, np.int32)
    term_to_row[vocabulary] = np.arange(1, known + 1)
    vectors = np.random.default_rng(0).normal(size=(len(passages.text), 3))
    product = np.zeros((known + 1, 3))
    passages.add_transposed(product, term_to_row, vectors)
    assert product[1:] == pytest.approx(
        (passages.sorted_terms()[0][:, :, None] == vocabulary).sum(axis=1).T @ vectors
    )
