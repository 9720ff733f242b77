"""Small tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    return [None, "", " ", "one", "  two  words ", "We've seen  'll \n\n\n she'll x's's '", "same same same same",
            "same same same same", "é ü 日本語 \U0001F600 text", "a<|endoftext|>b  c", "tab\tline\r\nend\n", "word " * 3000,
            "\x1c\x00 control"]
