import pytest

DOCS = "doc_id bigint, text string, id string, n_lines string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from ids and texts, with extra columns whose names operators use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    return build
