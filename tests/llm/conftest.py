"""Fixtures for testing every operator against the sample, edge-case and empty corpora."""

import pytest

from tests.llm.corpus import odd_corpus, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), **odd_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Return each corpus directory. The edge-case run disables broadcasts to exercise the large-table join paths."""
    if request.param == "odd_corpus":
        request.getfixturevalue("no_broadcasts")
    return request.getfixturevalue(f"{request.param}_dir")
