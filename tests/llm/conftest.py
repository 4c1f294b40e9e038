import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A small corpus directory that consists mostly of edge cases."""
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A corpus directory with empty tables."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture
def writer() -> corpora.TextGenerator:
    return corpora.TextGenerator()
