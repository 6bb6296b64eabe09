"""Fixtures for the public tokenizer shared by several operator tests."""

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.corpus import vocabulary_file
from shelfcast.llm.queries import WORD_TOKENIZER


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return vocabulary_file(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a reference function that encodes a whole text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
