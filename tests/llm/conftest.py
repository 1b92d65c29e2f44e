"""Small tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

# Python workers import the library, wherever pytest was started.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [os.path.abspath(os.path.join(os.path.dirname(__file__), "..", "..")), os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, bucket int, part int, docs string"


def sentences(seed: int, n_words: int) -> str:
    random_ = random.Random(seed)
    words = ["".join(random_.choice("abcdeioust") for _ in range(random_.randint(2, 9))) for _ in range(200)]
    return " ".join(random_.choice(words) for _ in range(n_words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Long, short, empty and NULL texts, copies, near copies and ties."""
    base = sentences(1, 300)
    texts = [base, base, base.replace(" ", "  ", 5), base.upper(), base + " end", sentences(2, 40), "", None, " \n\t ", "one", "one two",
             "a" * 400, "ab" * 90, "x y " * 100, "MIT License\n" * 3, "é è " * 30, "\u3000wide\u00a0space", base[:60], base[20:90],
             sentences(3, 20_000), "\n".join(["same line of text"] * 9)]
    return [(i, t, 1, 2, "other columns keep their names") for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
