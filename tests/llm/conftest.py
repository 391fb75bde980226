import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Build a documents table from texts; ids count from 0. Extra columns clash with names that results use."""

    def build(texts):
        data = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
        df = spark.createDataFrame(data, DOCUMENTS)
        return df.selectExpr("*", "'x' AS kept", "'x' AS n_words", "'x' AS digest", "'x' AS shard", "'x' AS component_id", "'x' AS tokens")

    return build
