import random

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) or (doc_id, text, source) rows."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA)

    return build


@pytest.fixture
def prose():
    """Made-up sentences from a fixed random generator."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 6))) for _ in range(400)]
    return lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
