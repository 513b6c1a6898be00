from __future__ import annotations

import pytest

from tests.llm.corpora import (
    make_edge_case_benchmark,
    make_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward-corpus")
    return write_corpus(folder, make_edge_case_documents(), make_edge_case_benchmark())


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample_dir", "awkward_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Provide the sample, edge-case and empty corpora.

    The edge-case corpus uses low thresholds to force the large-table code paths.
    """
    if request.param == "awkward_corpus":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)
