"""Corpus fixtures shared across the operator tests."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows():
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpora.make_documents_df(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpora.make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tiny_rows(tiny_data):
    return corpora.read_document_rows(tiny_data)


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan
