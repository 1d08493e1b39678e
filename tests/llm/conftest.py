from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus_dir(test_data):
    """Return the path to the smallest generated corpus."""
    return str(test_data / "sf0.001")
