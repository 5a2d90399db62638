"""Test deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    read_sample_rows,
)
from tests.support import collect_as_dict
from turnstile.llm import plans
from turnstile.llm.deobfuscation import build_lattice
from turnstile.llm.symbols import SymbolBatch, build_case_fold_table
from turnstile.llm.toxicity import train_toxicity_model

BENIGN_WORDS = """the a good book about small gardens will soon arrive and we hope that you like reading it in summer
    with some tea or coffee near our old school""".split()
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "l0s3r": "loser",
    "10ser": "loser",
    "f00l": "fool",
    "st*pid": "stupid",
    "i d i o t": "idiot",
    "L.O.S.E.R": "loser",
    "stuuuupiiid": "stupid",
    "foooooool": "fool",
    "s t u p 1 d": "stupid",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
    "i  d  i  o  t": "idiot",
    "l. o.s - e r": "loser",
    "iiddiioott": "idiot",
    "sttuupid": "stupid",
    "o l d  f o o l": "old fool",
}


def random_sentence(seed, *extra_words):
    rng = random.Random(seed)
    return " ".join(
        [
            *rng.choices(BENIGN_WORDS, k=12),
            *extra_words,
            *rng.choices(BENIGN_WORDS[2:], k=8),
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_sentence(n, INSULTS[n % 4]) if n < 100 else random_sentence(n))
        for n in range(400)
    ]
    labels = [
        *((n, int(n < 100)) for n in range(400)),
        (0, 1),
        (399, None),
        (None, 1),
        (5000, 1),
        (9001, 0),
    ]
    docs_df = create_documents_df(spark, rows + EDGE_CASE_ROWS[:3])
    return train_toxicity_model(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_examples=300,
    )


def test_restores_obfuscated_insults_and_preserves_plain_text(spark, model):
    plain_texts = ["Good tea, 42 cups! We like it.", "coffee", "", "Ünïcödé 漢字 😀"]
    texts = [f"you {obfuscated} there" for obfuscated in OBFUSCATED_WORDS] + plain_texts
    restored = collect_as_dict(
        model.restore(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "text",
    )
    assert [restored[n] for n in range(len(texts))] == [
        f"you {word} there" for word in OBFUSCATED_WORDS.values()
    ] + plain_texts


@pytest.mark.parametrize(
    "stretch", ["l1k3", "g00d", "t e a", "w1111", "sm*ll", "o.l.d"]
)
def test_decode_finds_minimum_cost_path(model, stretch):
    deobfuscator = model.deobfuscator.value
    case_fold_table = build_case_fold_table()

    def path_cost(path):
        units = SymbolBatch(
            ["".join(candidate for candidate, _ in path)], case_fold_table
        ).units.astype(np.uint64)
        units[:2] = ord(" ")
        ngrams = units[1:-2] | units[2:-1] << 16 | units[3:] << 32
        return (
            sum(cost for _, cost in path)
            - np.log(deobfuscator._model.probabilities(ngrams)).sum()
        )

    assert deobfuscator.decode(stretch) == "".join(
        candidate
        for candidate, _ in min(product(*build_lattice(stretch)), key=path_cost)
    )


def test_detects_insults_despite_obfuscation_or_long_benign_context(spark, model):
    long_text = " ".join(random_sentence(seed) for seed in range(1000, 2000))
    toxic = [
        *(random_sentence(500, "you", obfuscated) for obfuscated in OBFUSCATED_WORDS),
        f"{long_text} idiot",
    ]
    clean = [random_sentence(501), long_text, "g00d b00k", "t e a", "sooooo good"]
    scores = collect_as_dict(
        model.score(create_documents_df(spark, list(enumerate(toxic + clean)))),
        "doc_id",
        "score",
    )
    assert [scores[n] >= 0.5 for n in sorted(scores)] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_scores_edge_case_rows_and_preserves_clean_rows(spark, model, odd_docs):
    assert [0 <= row.score <= 1 for row in model.score(odd_docs).collect()] == [
        True
    ] * len(EDGE_CASE_ROWS)
    benign_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    docs_df = create_documents_df(spark, [*benign_rows, (1, "you 1d10t")])
    assert model.drop_toxic(docs_df).columns == docs_df.columns
    assert to_multiset(model.drop_toxic(docs_df), "doc_id", "text") == Counter(
        benign_rows
    )


def test_model_trained_on_empty_input_flags_nothing_as_toxic(spark, no_docs, odd_docs):
    untrained_model = train_toxicity_model(
        no_docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert untrained_model.drop_toxic(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert untrained_model.score(no_docs).collect() == []


def test_plan_meets_recall_and_false_positive_targets_on_held_out_labels(spark):
    # Only the largest sample has enough held-out toxic documents to measure recall. A tenth of them contain no insult.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    predictions = [
        row
        for row in plans.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([row.predicted for row in predictions if labels[row.doc_id]]) > 0.85
    assert (
        np.mean([row.predicted for row in predictions if not labels[row.doc_id]]) < 0.01
    )


def test_sharded_character_model_matches_unsharded_model(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, random_sentence(n, INSULTS[n % 4]) if n < 100 else random_sentence(n))
            for n in range(400)
        ],
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < 100)) for n in range(400)], "doc_id long, toxic int"
    )
    unsharded = train_toxicity_model(docs_df, labels_df)
    sharded = train_toxicity_model(docs_df, labels_df, max_ngrams=200)
    assert (
        len(sharded.language_model.stored.shards()) > 2
        and not unsharded.language_model.is_sharded
    )

    texts = [
        *(f"you {obfuscated} there" for obfuscated in OBFUSCATED_WORDS),
        "g00d tea",
        "plain tea",
        "",
        None,
        "漢 字 漢 字",
    ]
    input_df = create_documents_df(spark, list(enumerate(texts)))
    assert to_multiset(sharded.restore(input_df), "doc_id", "text") == to_multiset(
        unsharded.restore(input_df), "doc_id", "text"
    )
    assert to_multiset(sharded.score(input_df), "doc_id", "score") == to_multiset(
        unsharded.score(input_df), "doc_id", "score"
    )
    filtered_df = sharded.drop_toxic(input_df)
    assert filtered_df.columns == input_df.columns and filtered_df.count() == len(
        texts
    ) - len(OBFUSCATED_WORDS)
