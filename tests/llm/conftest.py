import pytest

# Made-up texts: odd rows that every corpus operator has to accept.
ODD_TEXTS = [None, "", "  \n\t", "one two", "É 漢字 😀 a", "12 34 !", "x" * 3000, "same text here", "same text here"]
SCHEMA = "doc_id long, text string, lang string, source string, shard int, slot string, n_words int, root long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text) pairs, with further columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", 7, "x", None, 1) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(list(enumerate(ODD_TEXTS)))


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
