"""Shared corpus fixtures for the corpus operator tests."""

import pytest

from tests.llm.samples import DOCS_SCHEMA, create_docs_df, edge_case_documents


@pytest.fixture(scope="session")
def corpus_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return edge_case_documents()


@pytest.fixture
def odd_docs(spark, odd_rows):
    return create_docs_df(spark, odd_rows)


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], DOCS_SCHEMA)
