import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, table


@pytest.fixture(scope="session")
def odd_frame(spark):
    return table(spark, make_edge_case_documents(), DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return table(spark, [], DOCUMENT_SCHEMA)
