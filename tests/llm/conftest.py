from __future__ import annotations

import pytest

from tests.llm.corpora import make_documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def odd_corpus(odd_docs, tmp_path_factory) -> str:
    """Return a directory whose ``documents`` table holds the edge-case documents."""
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    odd_docs.coalesce(3).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)
