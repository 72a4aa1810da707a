"""Fixtures for the edge-case inputs that every operator must handle."""

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture
def odd(spark):
    """Return documents with nulls, empty and long texts, ties, duplicates and column conflicts."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def empty(spark):
    return documents(spark, [])


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["sf0.01"]
