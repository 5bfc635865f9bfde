"""Helpers for tests of the corpus operators: small tables with odd rows, and the tokenizer files."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def corpus_session(spark):
    from martwright.llm.batches import ship_package

    ship_package(spark)
    return spark


@pytest.fixture(scope="session")
def documents(corpus_session):
    """Make a documents table from (doc_id, text) pairs."""

    def make(rows):
        return corpus_session.createDataFrame(rows, "doc_id long, text string")

    return make


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]
