"""Near words against a comparison of all pairs; all words are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from touchline.llm import spelling


def _edits(word, letters):
    cuts = range(len(word) + 1)
    found = {word[:i] + word[i + 1 :] for i in cuts} | {word[:i] + x + word[i:] for i in cuts for x in letters}
    return (found | {word[:i] + x + word[i + 1 :] for i in cuts[:-1] for x in letters}) - {word}


def _expected(counts, letters, times=5):
    out = {}
    for word, n in counts.items():
        near = _edits(word, letters) & counts.keys()
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[word] = (n, len(near), best if best and counts[best] >= times * n else None)
    return out


@pytest.mark.parametrize("block", [7, 20_000])
def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw, letters = random.Random(3), "abé𝄞"
    words = {"".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(700)} | {"a" * 3000, "a" * 2999, "b" + "a" * 2999}
    counts = {word: draw.choice([1, 4, 5, 25, 25, 130, 700]) for word in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r["word"]: r for r in spelling.variants(table).collect()}
    expected = _expected(counts, letters)
    assert {w: (r["n"], r["n_near"], r["form"]) for w, r in got.items()} == expected
    for word, row in got.items():
        assert row["form_n"] == (counts[row["form"]] if row["form"] else None)
        while expected[word][2]:
            word = expected[word][2]
        assert row["root"] == word


def test_words_are_runs_of_letters_that_occur_often_enough(spark):
    texts = ["Straße, STRASSE strasse's", "ÉCOLE école9Écoles", None, "", "strasse-Strasse strasse"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in docs.select(spelling.runs(F.col("text"))).collect()]
    assert found == [["straße", "strasse", "strasse", "s"], ["École", "école", "Écoles"], [], [], ["strasse"] * 3]
    words = docs.select(F.explode(spelling.runs(F.col("text"))).alias("word"))
    assert [tuple(r) for r in spelling.vocabulary(words).collect()] == [("strasse", 5)]
    assert spelling.variants(spelling.vocabulary(words).limit(0)).count() == 0
    assert [tuple(r) for r in spelling.variants(spelling.vocabulary(words)).collect()] == [("strasse", 5, 0, None, None, "strasse")]
