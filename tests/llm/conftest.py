import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with extra columns whose names operators use inside."""

    def make(rows):
        full = [(i, t, "en", "src0", len(t or ""), 7, ["x"]) for i, t in rows]
        return spark.createDataFrame(
            full,
            "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, words array<string>",
        )

    return make
