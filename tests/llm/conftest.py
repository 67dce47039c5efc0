"""Fixtures for exercising large-input code paths with small datasets."""

import os
from pathlib import Path

import pytest


@pytest.fixture
def small_pieces(monkeypatch):
    """Make tasks split their rows into many small chunks and flush partial sums early."""
    monkeypatch.setattr("wardflow.llm.text.PIECE_BYTES", 2000)
    monkeypatch.setattr("wardflow.llm.arrays._PENDING_ROWS", 200)


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
