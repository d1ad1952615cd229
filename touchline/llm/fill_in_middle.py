"""Fill-in-the-middle: texts rearranged so that a model learns to write a missing middle part.

Two cuts split a text into prefix, middle and suffix. They are drawn from the row's key,
so every run cuts alike, and are given as ranks of units: code points, or whatever a
pattern matches. An indexable skip list finds where a unit begins. Each of its links
carries how many units and how many code points it spans, so a descent from the top lane
adds up to the exact place of both cuts.

Defined results: a null text counts as empty, a null key as an empty key; empty texts and
texts that already hold a marker stay plain; repeated rows are cut alike.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import fresh

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

#: A link of a lane spans this many links of the lane below.
SPAN = 16


class SkipList:
    """The units of a text by rank; ``widths`` holds the code points of each."""

    def __init__(self, widths: np.ndarray) -> None:
        units = np.ones(len(widths), np.uint8)
        self.lanes = [(units, widths)]
        while len(units) > SPAN:
            first = np.arange(0, len(units), SPAN)
            units, widths = (np.add.reduceat(x, first, dtype=np.int64) for x in (units, widths))
            self.lanes.append((units, widths))

    def code_points(self, rank: int) -> int:
        """How many code points lie before the unit of this rank, the first being 0."""
        at = before = 0
        for units, widths in reversed(self.lanes):
            at *= SPAN
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                before += int(widths[at])
                at += 1
        return before


def unit_widths(text: str, unit: regex.Pattern | None) -> np.ndarray:
    """Code points of each match of ``unit`` and of each stretch between matches; each code point, if it is None."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    bounds = {0, len(text)}
    for match in unit.finditer(text):
        bounds.update(match.span())
    return np.diff(np.array(sorted(bounds), np.int64))


def rearrange(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    seed: int = 1,
    rearranged: int = 90,
    suffix_first: int = 20,
    unit: str | None = None,
    into: str = "fim",
) -> DataFrame:
    """``docs`` with a struct ``into``: units, form, prefix_chars, middle_chars and output.

    ``rearranged`` percent of the texts change their form; of those, ``suffix_first``
    percent put the marked prefix after the suffix (form ``spm``), the others before it
    (``psm``). The middle always comes last. The rest stays ``plain``.
    """
    pattern = None if unit is None else regex.compile(unit)

    @F.pandas_udf("units int, first int, second int")
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        found = []
        for value, *draws in zip(texts, one, other, strict=True):
            widths = unit_widths(value, pattern)
            units = SkipList(widths)
            found.append((len(widths), *sorted(units.code_points(draw % (len(widths) + 1)) for draw in draws)))
        return pd.DataFrame(found, columns=["units", "first", "second"], dtype="int32")

    whole, digest, cut = fresh(docs.columns, "whole", "digest", "cut")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumn(digest, F.sha2(named.cast("binary"), 256))
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    first, second = F.col(f"{cut}.first"), F.col(f"{cut}.second")
    value = F.col(whole)
    marked = F.lit(False)
    for marker in MARKERS:
        marked |= F.contains(value, F.lit(marker))
    form = (
        F.when((value == "") | marked | (draw[2] % 100 >= rearranged), "plain")
        .when(draw[3] % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    prefix = F.concat(F.lit(PREFIX), F.substr(value, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr(value, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr(value, second + 1))
    output = (
        F.when(form == "psm", F.concat(prefix, suffix, middle))
        .when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(value)
    )
    result = F.struct(
        F.col(f"{cut}.units").alias("units"),
        form.alias("form"),
        F.when(form != "plain", first).alias("prefix_chars"),
        F.when(form != "plain", second - first).alias("middle_chars"),
        output.alias("output"),
    )
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    return drawn.withColumn(cut, cuts(value, draw[0], draw[1])).select(*kept, result.alias(into))


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given, from its output and form."""

    def between(start: str, end: str | None) -> Column:
        rest = F.substr(output, F.locate(start, output) + len(start))
        return rest if end is None else F.substring_index(rest, end, 1)

    middle = between(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
