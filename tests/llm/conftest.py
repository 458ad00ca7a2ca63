"""Shared fixtures for the corpus data directories."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_TABLES, write_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def corpora(spark, tmp_path_factory):
    """Return the directories of the generated, hand-written edge-case and empty corpora."""
    return {
        "generated": get_data_dir("sf0.001"),
        "odd": write_tables(tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty-corpus"), {}),
    }
