"""Near-duplicate classes against a comparison of all pairs; all texts are made up."""

from __future__ import annotations

import random

from touchline.llm import graph, near_duplicates
from touchline.session import run_folder


def _shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def _expected(texts, least=0.8):
    """The smallest key that links of all pairs lead to."""
    sets, root = [_shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= least * len(one | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in range(len(texts))}


def test_classes_equal_those_of_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    draw = random.Random(5)

    def words(count):
        return [f"w{draw.randrange(5000)}" for _ in range(count)]

    def edited(text, count):
        text = list(text)
        for _ in range(count):
            text[draw.randrange(len(text))] = f"w{draw.randrange(5000)}"
        return text

    chain = [words(200)]
    while len(chain) < 120:  # each text is an edit of an earlier one, so distant ones aren't similar
        chain.append(edited(draw.choice(chain), 4))
    star, passage = words(150), words(90)
    copies = [edited(star, draw.randrange(7)) for _ in range(80)]  # their similarity lies on both sides of the bound
    quoting = [words(20) + passage + words(20) for _ in range(80)]  # share a passage, but aren't copies
    texts = [" ".join(t) for t in (*chain, *copies, *quoting)]
    draw.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.classes(docs).collect()} == _expected(texts)


def test_a_group_of_links_is_settled_in_one_round_and_chains_in_few(spark):
    group = [(a, b) for a in range(40) for b in range(a)]
    chain = [(i + 1, i) for i in range(100, 400)]
    folder = run_folder(spark, "components")
    found = graph.components(spark.createDataFrame(group, "a long, b long"), f"{folder}/group")
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(40)}
    assert spark.read.parquet(f"{folder}/group/links-1").isEmpty()
    found = graph.components(spark.createDataFrame([*chain, (7, 7)], "a long, b long"), f"{folder}/chain")
    assert {tuple(r) for r in found.collect()} == {(i, 100) for i in range(100, 401)} | {(7, 7)}
