"""End-to-end tests of the corpus pipeline on a synthetic corpus with one case per stage."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_text

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": "i8", "text": "str", "lang": "str", "source": "str", "n_chars": "i8"}
)


def write_corpus(data_dir, doc_rows, labels, benchmark_items):
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in doc_rows
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    for name, entries, schema in (
        ("labels", labels, {"doc_id": "i8", "toxic": "i4"}),
        ("benchmark", benchmark_items, {"item_id": "i8", "text": "str"}),
    ):
        pq.write_table(
            pa.table([list(entries), list(entries.values())], pa.schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    clean_texts = {
        n: f"{random_text(n, 60)}\n{random_text(n + 0.5, 60)}" for n in range(40)
    } | {40: random_text(40, 200), 41: "", None: None}
    toxic_texts = {
        n: f"{random_text(n, 20)} you nitwit {random_text(-n - 0.5, 20)}"
        for n in range(100, 112)
    }
    benchmark_item = random_text("item", 30)
    dirty_texts = {
        200: f"{random_text(200, 20)} n1tw1t",
        201: clean_texts[0],
        202: f"{random_text(202, 30)}\n{random_text(1, 60)}",
        203: f"{clean_texts[40]} and more",
        204: f"{random_text(204, 50)} {benchmark_item} {random_text(205, 50)}",
    }
    doc_rows = [*(clean_texts | toxic_texts | dirty_texts).items(), (3, clean_texts[3])]
    data_dir = write_corpus(
        tmp_path,
        doc_rows,
        dict.fromkeys(range(40), 0) | dict.fromkeys(toxic_texts, 1),
        {1: benchmark_item},
    )

    input_ids_by_stage = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == DOCUMENTS_SCHEMA.names
            input_ids_by_stage[name] = {
                row.doc_id
                for row in docs.collect()
                if (row.n_chars or 0) == len(row.text or "")
            }
            return stage(spark, docs, sf_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    token_ids_by_doc = defaultdict(list)
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()

    stage_inputs = list(input_ids_by_stage.values())
    assert [
        before - after for before, after in zip(stage_inputs, stage_inputs[1:])
    ] == [{*toxic_texts, 200}, {201}, {203}, {204}]
    decode = Tokenizer.from_file(tokenizer_file).decode
    assert {
        doc_id: decode(token_ids[:-1]) for doc_id, token_ids in token_ids_by_doc.items()
    } == clean_texts | {None: "", 202: random_text(202, 30)}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}, {})).collect() == []
    )
