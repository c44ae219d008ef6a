"""Fixtures for the operators' tokenizer and a reference encoder that uses the ``tokenizers`` library directly."""

import os

import pytest
from tokenizers import Tokenizer

from stayline.llm.tokens import ByteTokenizer


@pytest.fixture(scope="session")
def tokenizer() -> ByteTokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return ByteTokenizer.load()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a reference function that encodes an entire text to token IDs in one call."""
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
