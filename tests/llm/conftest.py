import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts or (text, lang, source) rows; ids count from 0."""

    def build(rows):
        full = [(r, "en", "a") if r is None or isinstance(r, str) else r for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t)) for i, (t, lang, source) in enumerate(full)], DOCUMENTS
        )

    return build
