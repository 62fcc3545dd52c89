"""Column helpers for operators that work on arrays inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters that part words and are not the space itself.
OTHER_BLANKS = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body`` uses it within a loop.

    A plain column reference gives no such promise: the optimizer may move
    its expression into the lambda function that refers to it.
    """
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """``text`` with every blank as a space."""
    for blank in OTHER_BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of characters other than space and 0x09-0x0D."""
    return F.array_remove(F.split(spaced(text), " "), "")
