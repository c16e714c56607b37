"""Small built tables shared by the tests of the text operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, score double, kept int"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) pairs; the other columns clash with names that operators use."""

    def build(rows):
        full = [(i, t, "en", "made up", len(t or ""), f"row {i}", 0.5, 3) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


# Words made up for the tests.
PROSE = (
    "the river bends twice before it meets the old mill and every spring the water carries "
    "branches past the garden where two children count boats until the evening bell rings"
)


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and blank texts, repeated rows, shared ids, copies, and a very long text."""
    return [
        (5, PROSE),
        (3, PROSE.replace(" ", "\t\n")),
        (None, PROSE),
        (7, None),
        (8, ""),
        (9, " \n "),
        (10, "One"),
        (10, "One"),
        (10, "Two  spaces \n and a tail "),
        (None, None),
        (11, "ünï çödé — 東京   x"),
        (12, " ".join(f"w{i % 977}x{i % 31}" for i in range(40_000))),
        (13, "<|endoftext|> </s>\\l"),
    ]
