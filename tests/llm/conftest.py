import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from a list of texts (or of ids with texts), with extra columns whose names
    clash with names that the operators use."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, "x", None, 7) for i, t in rows],
            "doc_id long, text string, score string, kept boolean, h long")
    return make
