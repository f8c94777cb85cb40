"""Fixtures for the text operator tests."""

from __future__ import annotations

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus(test_data) -> Path:
    """Return a corpus directory with about 1,000 documents, plus labels, pages and a benchmark."""
    return test_data / "sf0.01"


@pytest.fixture(scope="session")
def small_corpus(test_data) -> Path:
    """Return a directory with the same tables as `corpus` but about 200 documents."""
    return test_data / "sf0.001"
