"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents from texts, or from (doc_id, text) pairs."""

    def build(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def corpus(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")
