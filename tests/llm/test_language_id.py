"""Test character models against a Kneser-Ney reference, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    read_sample_rows,
)
from turnstile.llm import plans
from turnstile.llm.char_model import count_ngrams, fit_char_models
from turnstile.llm.language_id import train_language_identifier
from turnstile.llm.symbols import SymbolBatch, build_case_fold_table

# Synthetic languages with different alphabets.
ALPHABETS = {"north": "aeinrst", "south": "aeioulm", "east": "абвгеор"}


def reference_kneser_ney(counts, ngram):
    """Return P(last symbol | preceding symbols), given counts of n-grams of the same order as `ngram`."""
    if not ngram:
        return 1 / 65_535
    count_of_counts = Counter(counts.values())
    discount = (1 + count_of_counts[1]) / (
        3 + count_of_counts[1] + 2 * count_of_counts[2]
    )
    lower_order_prob = reference_kneser_ney(
        Counter(gram[1:] for gram in counts), ngram[1:]
    )
    successor_counts = [n for gram, n in counts.items() if gram[:-1] == ngram[:-1]]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def trigrams(text):
    padded = f"\1 {text} "
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def test_probabilities_match_kneser_ney_and_sum_to_one_even_when_pruned(spark):
    texts = [random_text(seed, 30, "abcde") for seed in range(4)]
    counts_df = count_ngrams(
        spark.createDataFrame([(0, text) for text in texts], "model int, text string"),
        3,
    )
    full_model, empty_model = fit_char_models(counts_df, 2, 3)
    ngrams, _ = SymbolBatch(["Abba, dead 12 zebra!"], build_case_fold_table()).ngrams(3)
    trigram_counts = Counter(ngram for text in texts for ngram in trigrams(text))
    assert full_model.probabilities(ngrams) == pytest.approx(
        [reference_kneser_ney(trigram_counts, n) for n in trigrams("abba dead zebra")]
    )

    [pruned_model] = fit_char_models(counts_df, 1, 3, max_ngrams=90)
    [all_hashes], hashes_per_part = (
        [set(part.model.weights.hashes) for part in model.parts()]
        for model in (full_model, pruned_model)
    )
    assert (
        max(map(len, hashes_per_part)) <= 90 < len(all_hashes)
        and set().union(*hashes_per_part) == all_hashes
    )
    assert (
        pruned_model.probabilities(ngrams).tolist()
        == full_model.probabilities(ngrams).tolist()
    )
    ab_prefixed_ngrams = (
        np.arange(1, 1 << 16, dtype=np.uint64) << 32 | ord("b") << 16 | ord("a")
    )
    assert [
        model.probabilities(ab_prefixed_ngrams).sum()
        for model in (full_model, pruned_model, empty_model)
    ] == pytest.approx([1, 1, 1])


def test_word_hash_is_independent_of_position_and_case():
    hashes, _ = SymbolBatch(
        ["one Two", "", "three, two one"], build_case_fold_table()
    ).words()
    assert list(hashes[[0, 1]]) == list(hashes[[4, 3]]) and len(set(hashes)) == 3
    assert list(SymbolBatch(["THREE"], build_case_fold_table()).words()[0]) == [
        hashes[2]
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    languages = list(ALPHABETS)
    docs = create_documents_df(
        spark,
        [(n, random_text(n, 25, ALPHABETS[languages[n % 3]])) for n in range(1800)]
        + EDGE_CASE_ROWS,
    )
    lang_col = when(col("doc_id").between(0, 9003), lit(languages)[col("doc_id") % 3])
    return train_language_identifier(
        docs.withColumn("lang", lang_col), false_rejection_rate=0.05
    )


def test_identifies_known_languages_and_rejects_unknown_language(spark, identifier):
    alphabets = [*ALPHABETS.values(), "kwxyzpo"]
    docs = create_documents_df(
        spark, [(n, random_text(-n - 0.5, 25, alphabets[n % 4])) for n in range(400)]
    )
    predictions = sorted(identifier.identify(docs).collect())
    for i, lang in enumerate(ALPHABETS):
        assert {row.closest for row in predictions[i::4]} == {lang}
        assert sum(row.lang == lang for row in predictions[i::4]) >= 85
    assert {row.lang for row in predictions[3::4]} == {"und"}


def test_sharded_models_preserve_all_ngrams(spark):
    rows = [
        (n, random_text(n, 12, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["north", "east"] * 3)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sharded_identifier = train_language_identifier(docs, order=3, max_ngrams=130)
    for row, (_, text, expected_lang) in zip(
        sorted(sharded_identifier.identify(docs).collect()), rows, strict=True
    ):
        trigram_counts = Counter(
            ngram
            for _, train_text, lang in rows
            if lang == expected_lang
            for ngram in trigrams(train_text)
        )
        assert row.closest == expected_lang
        assert row.cross_entropy == pytest.approx(
            -np.log2(
                [reference_kneser_ney(trigram_counts, n) for n in trigrams(text)]
            ).mean()
        )
    assert len(sharded_identifier.models.shards()) > 2


def test_texts_without_letters_are_undetermined(identifier, odd_docs):
    predictions = identifier.identify(odd_docs).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    undetermined = {
        (row.doc_id, row.score, row.lang) for row in predictions if row.closest == "und"
    }
    assert undetermined == {
        (doc_id, 0, "und") for doc_id in (9001, 9002, 9003, None, 2**63 - 1)
    }


def test_all_texts_are_undetermined_without_training_data(no_docs, odd_docs):
    untrained_identifier = train_language_identifier(
        no_docs.withColumn("lang", lit("north"))
    )
    assert {
        row.closest for row in untrained_identifier.identify(odd_docs).collect()
    } == {"und"}
    assert untrained_identifier.identify(no_docs).collect() == []


def test_plan_is_accurate_on_held_out_documents(spark, medium_dir):
    ground_truth = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir, "documents")
    }
    predictions = plans.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(ground_truth)
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
