"""Small document tables for the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Makes a documents table of ``(doc_id, text)`` rows; the other columns are made up."""

    def make(rows: list[tuple]):
        filled = [(i, text, "en", "made-up", None if text is None else len(text)) for i, text in rows]
        return spark.createDataFrame(filled, "doc_id long, text string, lang string, source string, n_chars long")

    return make
