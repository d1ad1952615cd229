"""Spelling variants: words that differ by one inserted, deleted or replaced code point, by finite-state composition.

The vocabulary becomes a minimal acceptor. Composed with a transducer that makes one edit,
and with the acceptor again, it accepts exactly the pairs of near words. Both words of a
pair share one of their halves, so the pairs are split by that half: words that start
alike are composed from the letter after it, words that end alike from the end backwards.
Each task composes the acceptor of some halves, and a half that very many words share is
dealt to several tasks in blocks.

Defined results: words are distinct rows of at least one code point; null words and counts
are left out by :func:`vocabulary`; ties go to the word that comes first in code-point order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.session import run_folder

#: Latin letters, with and without marks.
RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Words of one acceptor; a half that more words share is dealt in blocks of this size.
BLOCK = 20_000

#: The words that one acceptor must hold together: those that share a half, or two blocks of them.
CELL = ["from_end", "shorter", "half", "low", "high"]


def runs(text: Column) -> Column:
    """The runs of letters of a text in order, with A-Z in lower case; an empty array for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(RUN), F.lit(0))


def vocabulary(words: DataFrame, shortest: int = 6, fewest: int = 5) -> DataFrame:
    """(word, n) of the rows of ``words`` that have ``shortest`` code points and occur ``fewest`` times."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= fewest)


class Acceptor:
    """The minimal acceptor of sorted, distinct sequences.

    ``arcs[state]`` maps a symbol to the next state and to the number of words that come
    before those of the arc, so the arcs of a word add up to its rank. States are numbered
    after all that they lead to.
    """

    def __init__(self, words: list[tuple]) -> None:
        self.arcs: list[dict] = []
        self.final: list[bool] = []
        self.words: list[int] = []  # how many words a state accepts
        self.known: dict[tuple, int] = {}
        path, last = [(False, {})], ()  # the states of the last word, which may still get arcs
        for word in words:
            shared = 0
            while shared < len(last) and last[shared] == word[shared]:
                shared += 1
            self._close(path, last, shared)
            path += [(False, {}) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[tuple], last: tuple, shared: int) -> None:
        while len(path) > shared + 1:
            state = self._state(*path.pop())
            path[-1][1][last[len(path) - 1]] = state

    def _state(self, final: bool, arcs: dict) -> int:
        state = self.known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            ranked, before = {}, int(final)
            for symbol, target in arcs.items():
                ranked[symbol] = (target, before)
                before += self.words[target]
            self.arcs.append(ranked)
            self.final.append(final)
            self.words.append(before)
        return state

    def common(self, one: int, other: int) -> Iterator[tuple[int, int]]:
        """The ranks that two states give to the words that both accept."""
        open_pairs = [(one, other, 0, 0)]
        while open_pairs:
            one, other, a, b = open_pairs.pop()
            if one == other:
                yield from zip(range(a, a + self.words[one]), range(b, b + self.words[one]), strict=True)
                continue
            if self.final[one] and self.final[other]:
                yield a, b
            for symbol, (target, before) in self.arcs[one].items():
                if symbol in self.arcs[other]:
                    match, skipped = self.arcs[other][symbol]
                    open_pairs.append((target, match, a + before, b + skipped))

    def edits(self, state: int) -> Iterator[tuple[int, int]]:
        """Ranks, as the state gives them, of near words whose first difference is the next symbol."""
        arcs = list(self.arcs[state].items())
        for i, (symbol, (one, a)) in enumerate(arcs):
            if self.final[state] and self.final[one]:
                yield 0, a
            for later, (other, b) in arcs[i + 1 :]:
                yield from ((a + x, b + y) for x, y in self.common(one, other))
                if later in self.arcs[one]:
                    target, before = self.arcs[one][later]
                    yield from ((a + before + x, b + y) for x, y in self.common(target, other))
                if symbol in self.arcs[other]:
                    target, before = self.arcs[other][symbol]
                    yield from ((a + x, b + before + y) for x, y in self.common(one, target))

    def near(self) -> np.ndarray:
        """Ranks of all pairs of words that begin with the same symbol and are one edit apart."""
        reached: list[list[np.ndarray]] = [[] for _ in self.arcs]
        reached[self.start] = [np.zeros(1, np.int64)]
        found = [np.zeros((0, 2), np.int64)]
        for state in range(self.start, -1, -1):
            before = np.concatenate(reached[state])
            reached[state] = []
            for target, skipped in self.arcs[state].values():
                reached[target].append(before + skipped)
            if state != self.start and len(self.arcs[state]) + self.final[state] > 1:
                pairs = np.array(list(self.edits(state)), np.int64).reshape(-1, 2)
                found.append((before[:, None, None] + pairs).reshape(-1, 2))
        return np.concatenate(found)


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it shares with near words, of its own length and of one less."""
    length = F.length("word")
    ways = [
        F.struct(F.lit(end).alias("from_end"), (length - less).cast("int").alias("shorter"))
        for end in (False, True)
        for less in (0, 1)
    ]
    split = words.select("word", "n", F.explode(F.array(*ways)).alias("way")).select("word", "n", "way.*").where("shorter > 0")
    read = F.when(F.col("from_end"), F.reverse("word")).otherwise(F.col("word"))
    first = F.floor(F.col("shorter") / 2)
    size = F.when(F.col("from_end"), F.col("shorter") - first).otherwise(first).cast("int")
    return split.withColumn("half", F.substr(read, F.lit(1), size)).withColumn("rest", F.substr(read, size + 1))


def _near_in(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among rows of the same cell; rows are sorted by cell and rest."""
    rows = rows[rows.duplicated(CELL, keep=False)]
    cells = (rows[CELL] != rows[CELL].shift()).any(axis=1).cumsum()
    pairs = Acceptor([(cell, *rest) for cell, rest in zip(cells, rows["rest"], strict=True)]).near()
    one, other = (rows.iloc[pairs[:, i]].reset_index(drop=True) for i in (0, 1))
    shorter = np.minimum(one["word"].str.len(), other["word"].str.len())
    blocks = np.sort([one["block"], other["block"]], axis=0)
    wanted = (shorter == one["shorter"]) & (blocks[0] == one["low"]) & (blocks[1] == one["high"])
    # Words that also start alike have met from the start.
    start = one["shorter"] // 2
    alike = [a[:k] == b[:k] for a, b, k in zip(one["word"], other["word"], start, strict=True)]
    wanted &= ~(one["from_end"] & np.array(alike, bool))
    one, other = one[wanted], other[wanted]
    both = [pd.DataFrame({"word": a["word"], "near": b["word"], "near_n": b["n"]}) for a, b in ((one, other), (other, one))]
    return pd.concat(both)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that are one edit apart, both ways round."""
    split = _halves(words)
    key = ["from_end", "shorter", "half"]
    many = split.groupBy(key).count().where(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (
        split.join(many, key, "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )

    def compose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                rows = pd.concat(held, ignore_index=True)
                whole = (rows[CELL] != rows[CELL].iloc[-1]).any(axis=1)  # the last cell may go on
                yield _near_in(rows[whole])
                held = [rows[~whole]]
        if held:
            yield _near_in(pd.concat(held, ignore_index=True))

    placed = dealt.select(*CELL, "block", "rest", "word", "n").repartition(*CELL).sortWithinPartitions(*CELL, "rest")
    return placed.mapInPandas(compose, "word string, near string, near_n long")


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``words`` (word, n) with n_near, form, form_n and root.

    A word's form is its most frequent near word, if that is at least ``times`` as
    frequent; its root is where the forms of forms end, or the word itself.
    """
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, -F.col("best.n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    return forms.join(_roots(forms, folder), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root) of all words with a form. Each round doubles the steps taken, so a few are enough."""
    spark = forms.sparkSession
    roots, step = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        roots.write.parquet(f"{folder}/roots-{step}")
        roots, step = spark.read.parquet(f"{folder}/roots-{step}"), step + 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
