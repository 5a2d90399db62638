"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

import os

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def any_tokenizer_file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
