"""Document tables made up for the tests, with the odd rows that every operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own, as extra columns of the input.
CLASHING = ("id", "fp", "n", "row", "doc", "copy", "spans", "words", "score", "kept", "rate", "place", "component_id")

PROSE = "the river runs past the old mill and the town sleeps under a cold clear sky until morning comes again"
ODD_TEXTS = (
    None, "", "   \n\t ", "a", "1 2 3", PROSE, PROSE, PROSE.upper(), "\u00e9t\u00e9 \U0001f600 \u4f60\u597d \x00 \x1c end",
    "x" * 100_000, " ".join(f"w{i % 997}" for i in range(60_000)), "<|endoftext|> don't\u3000stop", "$1 \\1 {0} .*",
)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from texts or whole rows."""

    def build(rows, clashing=False):
        rows = [r if isinstance(r, tuple) else (i, r, "en", f"s{i % 2}", len(r or "")) for i, r in enumerate(rows)]
        docs = spark.createDataFrame(rows, SCHEMA)
        for name in CLASHING if clashing else ():
            docs = docs.selectExpr("*", f"'own' AS {name}")
        return docs

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Odd texts, nulls in every column, and a row that occurs twice; all under clashing extra columns."""
    rows = [(i, t, "en" if i % 2 else None, "s1" if i % 3 else None, None) for i, t in enumerate(ODD_TEXTS)]
    return documents([*rows, rows[5], (None, PROSE, None, None, None), (None, None, None, None, None)], clashing=True)
