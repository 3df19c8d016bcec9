"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts or (id, text, lang, source) rows."""

    def build(rows):
        full = [(i, r, "en", "a", len(r or "")) if r is None or isinstance(r, str) else (*r, len(r[1] or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, SCHEMA)

    return build


#: Made up for tests: empty, blank, non-ASCII, one-word, repeated and long texts.
ODD_TEXTS = [None, "", "  \n\t ", "one", "One", "one two", "Ünï çødé wörds 日本語 text", "a\x0bb\x0cc\x1cd e", "same text here now",
             "same text here now", "12 34 56", "!!! ... ???", "word " * 30000, "\U0001F600 emoji ​ zero width"]
