"""Documents made up for the tests, and the library's path for Python workers."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, source string, size int, path string, spans string, `a b` string"


def rows_of(texts, sources=("web", "books", None)):
    """Rows with columns whose names the operators use themselves."""
    return [(i, text, sources[i % len(sources)], 7, "x", "y", "z") for i, text in enumerate(texts)]


#: Made-up texts: none, blank, short, repeated, very long, and with unusual characters.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "Ünï cödé \U0001f600 words  with   gaps\r\nand lines",
    "the same text twice over " * 3,
    "the same text twice over " * 3,
    " ".join(f"word{i % 997}" for i in range(60_000)),
    "a\n\na\nb\na\nb",
    "x" * 5000,
    "mail someone@mail.example.com or +1 (555) 010-9999, host 10.0.0.300 or 10.0.0.30",
    *(f"text number {i} speaks of things that only text {i} knows, {'again and ' * (i % 5)}once" for i in range(30)),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, one row repeated whole and one id used for two texts."""
    rows = rows_of(ODD_TEXTS)
    return spark.createDataFrame([*rows, rows[5], (3, "another text", "web", 7, "x", "y", "z")], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
