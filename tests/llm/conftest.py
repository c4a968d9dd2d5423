import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)


@pytest.fixture
def make_docs(spark):
    """Provide a DataFrame factory for (doc_id, text, lang, source) rows, padded with nulls."""

    def make(rows, partitions=3):
        padded = [(*row, *[None] * (4 - len(row))) for row in rows]
        return spark.createDataFrame(padded, DOCUMENT_SCHEMA).coalesce(partitions)

    return make


@pytest.fixture
def odd_docs(make_docs):
    return with_conflicting_columns(make_docs(EDGE_CASE_DOCUMENTS))
