import pytest


@pytest.fixture
def documents(spark):
    """Rows (doc_id, text) as a table with the documents' other columns."""

    def make(rows, lang="en"):
        kind = "doc_id long, text string, lang string, source string, n_chars long"
        return spark.createDataFrame([(i, t, lang, "s", None if t is None else len(t)) for i, t in rows], kind)

    return make
