"""Model and vocabulary fixtures shared across test modules."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from remitlens.llm import bpe


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the same vocabulary with the ``tokenizers`` library, as a reference implementation."""
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / bpe.DEFAULT_VOCABULARY)
    )
