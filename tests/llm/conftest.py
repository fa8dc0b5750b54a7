"""Tokenizer fixtures built from public vocabularies."""

import pytest
from hypothesis import settings
from tokenizers import Tokenizer

from playworth.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from playworth.llm.tokenising import tokenizer_path

settings.register_profile("repeatable", derandomize=True, database=None, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER_FILE))


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
