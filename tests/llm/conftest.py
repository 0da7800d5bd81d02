"""Fixtures that provide small synthetic corpora."""

import pytest

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS

# Names that collide with the operators' temporary columns or require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "label",
    "cell",
    "content",
    "copies",
    "copy",
    "found",
    "a.b c",
    "_place",
)


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a corpus from texts, with IDs starting at 0."""
    return lambda *texts: table(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "en", "web") for doc_id, text in enumerate(texts)),
    )


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return ``EDGE_CASE_DOCUMENTS`` with extra columns that operators must pass through unchanged."""
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return table(DOCUMENT_SCHEMA, *EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *extra_columns, "map('k', doc_id) AS tags"
    )
