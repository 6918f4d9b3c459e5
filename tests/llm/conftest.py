import pytest


@pytest.fixture
def documents(table):
    """Return a factory that builds a ``(doc_id, text)`` DataFrame from texts or ID-text pairs."""

    def build_documents(texts):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(texts)
        ]
        return table(rows, "doc_id bigint, text string")

    return build_documents
