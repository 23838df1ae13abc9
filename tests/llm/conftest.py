from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from starload.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return load_vocabulary(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_TOKENIZER_FILE))
