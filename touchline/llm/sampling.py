"""Bounded samples of labelled rows, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRAIN = 1 << 40


def sample_by_label(rows: DataFrame, label: str, key: Column, most: int | dict) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label (all, if there are fewer), and the count of all rows by label.

    A row is drawn by the hash of its ``key`` alone, so the choice is the same in
    every run and needs neither a sort nor a shuffle of the rows. ``most`` is a
    number for every label, or numbers by label. Rows without a label are left out.
    """
    named = rows.where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in named.groupBy(label).count().collect()}
    share = F.lit(0)
    for value, count in counts.items():
        wanted = most[value] if isinstance(most, dict) else most
        share = F.when(F.col(label) == value, int(_GRAIN * min(1.0, wanted / count))).otherwise(share)
    return named.where(F.pmod(F.xxhash64(key), F.lit(_GRAIN)) < share), counts
