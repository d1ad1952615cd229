"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, even where a lambda uses it for each element."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space, in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def fresh(taken: list[str], *names: str) -> list[str]:
    """Names like ``names`` that no column of ``taken`` has, whatever its case."""
    used = {c.lower() for c in taken}
    out = []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out
