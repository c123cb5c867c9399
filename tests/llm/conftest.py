"""Shared fixtures for the corpus tests: the sample corpus and the tokenizer definition."""

import os
from pathlib import Path

import pytest

from vouchercast.llm.jobs import TOKENIZER_FILE


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """1,000 documents including duplicates, low-quality text and benchmark passages, plus pages and conversations."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")
