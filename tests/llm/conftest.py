import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a table of documents with an extra column from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, key string")

    return build
