"""Fixtures for the corpus operators."""

import os

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.vocabulary import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, Vocabulary
from tests.support import read_source_rows


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE)
    )


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_source_rows(sample, "documents")
    ]
