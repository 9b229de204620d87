import pytest

# Made-up rows for the tests: nulls, empty and blank texts, repeats, ties and
# columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, bits string, failed string"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "web", None, "size", None, "failed") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
