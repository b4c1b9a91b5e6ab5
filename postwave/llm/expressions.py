"""Small SQL-expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space and the ASCII controls from tab to carriage return.
SEPARATORS = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body`` as a variable.

    A column used inside a higher-order function may be inlined by the
    optimizer and then be computed once per array element; a lambda variable
    never is.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS[1:], " " * (len(SEPARATORS) - 1))
    return F.array_remove(F.split(spaced, " "), "")
