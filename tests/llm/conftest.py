"""Shared tokenizer fixture."""

import os

import pytest

from feedaudit.llm import queries


@pytest.fixture(scope="session")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return queries.load_tokenizer()
