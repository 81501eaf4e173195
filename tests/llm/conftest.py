"""Corpus fixtures shared by all operator tests."""

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge cases: nulls in every column, empty and long texts, ties, duplicates, name conflicts."""
    return write_corpus(
        tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus in which every table is empty."""
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
