import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build documents from (doc_id, text) or (doc_id, text, source) tuples."""

    def made(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return made
