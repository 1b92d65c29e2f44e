"""Word splitting shared by the text operators, as Spark expressions and for Python tasks."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: what separates words of running text.
SPACES = r"[\x20\x09-\x0D]+"
#: ASCII characters that are neither letters nor digits.
NON_ALNUM = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty stretches of a text between separators; none for a NULL text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row.

    The optimizer may merge projections and so repeat an expression for every element
    of a lambda that refers to it; a lambda's own argument is never recomputed.
    """
    return F.transform(F.array(value), use)[0]


def lower_words(text: str | None) -> list[bytes]:
    """Words of running text in a Python task: UTF-8, A-Z lower-cased, split at ASCII space."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
