"""Rearranged texts against plain slicing; all texts are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "ab", "é𝄞 ñ", "<P> in the text", "one two  three", "<" * 40, "S>" * 30, "x" * 70_000, " \n\t\r\n"]


@pytest.mark.parametrize("count", [0, 1, 15, 16, 17, 256, 257, 5000])
def test_every_rank_is_reached_exactly(count):
    widths = np.random.default_rng(count).integers(1, 300, count)
    units, ends = fim.SkipList(widths), np.concatenate([[0], np.cumsum(widths)])
    assert [units.code_points(rank) for rank in range(count + 1)] == ends.tolist()


def _expected(key, text):
    draws = [int(hashlib.sha256(f"1:{key}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(draw % (len(text) + 1) for draw in draws[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    form = "spm" if draws[3] % 100 < 20 else "psm"
    return len(text), form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + middle


def test_texts_are_cut_as_by_slicing_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(20 * len(TEXTS))]
    docs = spark.createDataFrame([*rows, rows[8]], "doc_id long, text string, cut string")
    found = fim.rearrange(docs)
    got = found.withColumn("back", fim.restore(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows) + 1 and found.columns == ["doc_id", "text", "cut", "fim"]
    for row in got:
        text = row["text"] or ""
        assert tuple(row["fim"]) == _expected(row["doc_id"], text) and row["back"] == text and row["cut"] == "kept"
    assert {row["fim"]["form"] for row in got} == {"plain", "psm", "spm"}
    assert fim.rearrange(docs.limit(0)).count() == 0


def test_cuts_fall_between_words_where_words_are_the_units(spark):
    docs = spark.createDataFrame([(i, "one two, three  four") for i in range(50)] + [(None, "one two")], "doc_id long, text string")
    rows = fim.rearrange(docs, unit=r"\w+", rearranged=100).select("text", "fim.*").collect()
    ends = {0, 3, 4, 7, 9, 14, 16, 20}
    for row in rows:
        assert row["units"] == (7 if len(row["text"]) > 7 else 3)
        assert {row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]} <= ends
