import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
    # Columns whose names the operators use themselves.
    T.StructField("size", T.StringType()), T.StructField("id", T.StringType()), T.StructField("kept", T.StringType()),
])

#: Texts made up for the tests: null, empty, blank, one word, other scripts, repeats and a very long one.
ODD_TEXTS = [None, "", " \n\t ", "word", "Ärger über Straße", "это короткий русский текст", "a b c d e f g", "a b c d e f g",
             "tick tock " * 60_000, "### *** 123 456", "line one is here\nline two is here\nline one is here"]


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        """Documents from (doc_id, text[, lang[, source]]) tuples."""
        full = [(*row, *[None] * (4 - len(row)))[:4] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or ""), "x", "y", "z") for row in full], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    rows = [(i, text, "en" if i % 2 else None, [None, "a", "b"][i % 3]) for i, text in enumerate(ODD_TEXTS)]
    return make_docs([*rows, (None, "no id here", "en", "a"), (3, "word", "en", "a"), (3, "word", "en", "a")])
