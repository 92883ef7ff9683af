"""Shared corpus fixtures for the training-data operator tests."""

import pytest

from grandstand.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, corpus_dir):
    return read_corpus_table(spark, corpus_dir, "documents")
