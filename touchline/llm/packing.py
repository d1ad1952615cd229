"""Packing: cut documents into pieces and pack them into token sequences by cutting-stock column generation.

1. Each document is tokenised in full and cut at the length of a sequence.
2. The histogram of piece lengths, rounded up to a hundred sizes or so, states a
   cutting-stock problem. Its linear program starts from one pattern per size; a knapsack
   over the dual prices finds the pattern that helps most, until none does.
3. Patterns are used as often as the program says, rounded down; what is left over
   is packed longest first.
4. If pieces may be cut further, the emptiest sequences are dissolved and their pieces
   fill the room of the others, so only as many are cut as no pattern fits.
5. Pieces of a size are ranked across all tasks without a sort, and a piece's rank
   picks its pattern, sequence and place.

Only the histogram, which has at most one row for each length, reaches the driver.

Defined results: a null text counts as empty and still yields its end token; pieces
of equal length are ranked by task and arrival; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm.columns import fresh
from touchline.llm.wordcache import WordCache, blocks
from touchline.session import run_folder

SEQUENCE = 2048
#: Lengths are rounded up to so many sizes, chosen to lose the least room, which bounds the linear program.
SIZES = 96
#: No piece is cut for less room than this, nor into parts that are shorter.
LEAST = 64
END = 1


class Encoder:
    """Ids of whole texts by a tokenizer that drops white space, remembering words.

    Printable Latin-1 words are cut by the tokenizer's own pattern and given to its
    merges directly; other words go through all its steps.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        self.letters = {b: b if b in printable else next(others) for b in range(256)}
        self.cut = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        self.words = WordCache(lambda words: map(self.encode, words))

    def encode(self, word: str) -> bytes:
        if word.isprintable() and (word.isascii() or max(word) < "Ā"):
            lowered = word.lower()
            found = []
            for part in (lowered,) if lowered.isalpha() else self.cut(lowered):
                if not part.isascii():
                    part = part.encode().decode("latin-1").translate(self.letters)
                found += [token.id for token in self.model.tokenize(part)]
        else:
            found = self.whole.encode(word, add_special_tokens=False).ids
        return array("I", found).tobytes()

    def __call__(self, texts: list[str]) -> list[bytes]:
        self.words.turn()
        find = self.words.__getitem__
        return [b"".join(map(find, x.replace("\n", " ").split(" "))) for x in texts]


def read_tokenizer(path: str | None = None) -> str:
    """The definition in ``path``, by default that of the words file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def cut_documents(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of at most a sequence: key, start, length, ids (little-endian 32-bit) and doc_tokens."""
    shared = docs.sparkSession.sparkContext.broadcast({"definition": tokenizer})
    end = np.array([END], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = shared.value  # it stays with the worker process, and so do the words of earlier tasks
        if "encoder" not in held:
            held["encoder"] = Encoder(held["definition"])
        for batch in batches:
            at = 0
            for block in blocks(batch["text"]):
                rows = []
                for name, ids in zip(batch["key"].iloc[at : at + len(block)], held["encoder"](block), strict=True):
                    ids += end
                    for start in range(0, len(ids), 4 * SEQUENCE):
                        piece = ids[start : start + 4 * SEQUENCE]
                        rows.append((name, start // 4, len(piece) // 4, piece, len(ids) // 4))
                at += len(block)
                yield pd.DataFrame(rows, columns=["key", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = chosen.mapInPandas(pieces, f"key {kind}, start long, length long, ids binary, doc_tokens long")
    return found.withColumnRenamed("key", key)


def round_lengths(demand: np.ndarray, most: int = SIZES) -> np.ndarray:
    """The size that each length counts as: one of at most ``most``, so that ``demand[n]`` pieces of length n lose the least room."""
    lengths = np.arange(len(demand))
    pieces, tokens = np.cumsum(demand, dtype=float), np.cumsum(demand * lengths, dtype=float)
    # lost[b, a]: the room lost if the lengths above a, up to b, all count as b.
    lost = lengths[:, None] * (pieces[:, None] - pieces) - (tokens[:, None] - tokens)
    lost[lengths[:, None] <= lengths] = np.inf
    lost[0, 0] = 0.0
    best, steps = lost[:, 0].copy(), []
    while best[-1] > 0 and len(steps) < most - 1:
        total = lost + best
        steps.append(total.argmin(axis=1))
        best = total[lengths, steps[-1]]
    size_of, upper = np.zeros(len(demand), np.int64), len(demand) - 1
    while upper > 0:
        lower = int(steps.pop()[upper]) if steps else 0
        size_of[lower + 1 : upper + 1] = upper
        upper = lower
    return size_of


def _knapsack(prices: np.ndarray, sizes: np.ndarray) -> tuple[float, np.ndarray]:
    """The dearest multiset of ``sizes`` (ascending) that fits in a sequence, by dynamic programming; (its price, copies)."""
    dearer = np.flatnonzero(prices > np.maximum.accumulate(np.concatenate(([0.0], prices[:-1]))))
    offered, worth = sizes[dearer], prices[dearer]  # a longer piece is of use only if it pays more than every shorter one
    best, last = np.zeros(SEQUENCE + 1), np.full(SEQUENCE + 1, -1)
    fits = np.searchsorted(offered, np.arange(SEQUENCE + 1), "right")
    for room in range(1, SEQUENCE + 1):
        best[room] = best[room - 1]
        if fits[room]:
            values = best[room - offered[: fits[room]]] + worth[: fits[room]]
            pick = values.argmax()
            if values[pick] > best[room] + 1e-12:
                best[room], last[room] = values[pick], dearer[pick]
    copies, left = np.zeros(len(sizes), np.int64), SEQUENCE
    while left > 0:
        if last[left] >= 0:
            copies[last[left]] += 1
            left -= sizes[last[left]]
        else:
            left -= 1
    return float(best[-1]), copies


def column_generation(sizes: np.ndarray, wanted: np.ndarray, most_steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (copies of each size), and how often to use each, for ``wanted`` pieces of the ``sizes``.

    It ends within half a percent of the best program, or after ``most_steps`` with what it has.
    """
    patterns = np.diag(SEQUENCE // sizes)
    inverse = np.diag(1.0 / (SEQUENCE // sizes))
    times = inverse @ wanted
    for _ in range(most_steps):
        worth, column = _knapsack(inverse.sum(axis=0), sizes)
        if worth <= 1 + 5e-3:
            break
        entering = inverse @ column
        steps = np.divide(times, entering, out=np.full(len(times), np.inf), where=entering > 1e-9)
        out = int(np.argmin(steps))
        pivot = inverse[out] / entering[out]
        times = np.maximum(times - steps[out] * entering, 0)
        times[out] = steps[out]
        inverse -= np.outer(entering, pivot)
        inverse[out] = pivot
        patterns[out] = column
    return patterns, times


def _patterns(sizes: np.ndarray, wanted: np.ndarray) -> Counter[tuple[int, ...]]:
    """How many sequences are filled by each pattern; together they hold every piece once."""
    left, bins = wanted.copy(), Counter()
    for pattern, times in zip(*column_generation(sizes, wanted), strict=True):
        count = min([int(times + 1e-6), *(left[pattern > 0] // pattern[pattern > 0])])
        if count > 0:
            bins[tuple(pattern)] += count
            left -= count * pattern
    while left.any():  # what rounding leaves, longest first; a pattern is repeated while its pieces last
        pattern, room = np.zeros(len(sizes), np.int64), SEQUENCE
        for i in range(len(sizes) - 1, -1, -1):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        bins[tuple(pattern)] += count
        left -= count * pattern
    return bins


def plan(demand: np.ndarray, cut: bool = False) -> pd.DataFrame:
    """Which pieces go where, for ``demand[s]`` pieces of size s.

    Ranks of a size from ``first`` up to ``end`` go to the sequences from ``sequence`` on,
    ``copies`` to each. With ``cut``, the emptiest sequences are dissolved and their pieces
    fill the room of the others: then ``take`` tokens of a piece go there, from ``skip`` on.
    """
    sizes = np.flatnonzero(demand)
    bins = _patterns(sizes, demand[sizes].astype(np.int64)) if len(sizes) else Counter()
    roomy = sorted(((SEQUENCE - int(sizes @ p), p, n) for p, n in bins.items()), reverse=True)
    surplus = sum(room * n for room, _, n in roomy if room >= LEAST) // SEQUENCE if cut else 0
    ranks, sequence = dict.fromkeys(sizes.tolist(), 0), 0
    rows, loose, open_ = [], [], []
    for room, pattern, n in roomy:
        gone = min(n, surplus)
        surplus -= gone
        slot = 0
        for size, copies in zip(sizes.tolist(), pattern, strict=True):
            if copies:
                first, kept = ranks[size], ranks[size] + gone * copies
                ranks[size] = kept + (n - gone) * copies
                if gone:
                    loose.append((size, first, gone * copies, 0))
                if n > gone:
                    rows.append((size, kept, ranks[size], copies, sequence, slot, 0, size))
                slot += copies
        if n > gone:
            if room >= LEAST:
                open_.append((room, sequence, n - gone, slot))
            sequence += n - gone
    while loose:
        size, first, many, skip = loose.pop()
        if not open_:  # no room is left: a new sequence for as many as needed
            new = max(1, many * (size - skip) // SEQUENCE)
            open_.append((SEQUENCE, sequence, new, 0))
            sequence += new
        room, at, n, slot = open_.pop()
        both, rest = min(many, n), size - skip
        take = min(rest, room)
        if 0 < rest - take < LEAST:  # neither part of a cut piece is a mere scrap
            take = rest - LEAST
        if take < min(rest, LEAST):  # too little room to be worth a cut
            loose.append((size, first, many, skip))
            continue
        rows.append((size, first, first + both, 1, at, slot, skip, take))
        if many > both:
            loose.append((size, first + both, many - both, skip))
        if rest > take:
            loose.append((size, first, both, skip + take))
        if n > both:
            open_.append((room, at + both, n - both, slot))
        if room - take >= LEAST:
            open_.append((room - take, at, both, slot + 1))
    names = ["size", "first", "end", "copies", "sequence", "before", "skip", "take"]
    return pd.DataFrame(rows, columns=names).astype("int64")


def pack(pieces: DataFrame, ids: str | None = None) -> DataFrame:
    """``pieces`` (length at most a sequence, and any other columns) with ``sequence_id`` and ``offset``.

    Given the name of their column of ids, pieces are cut where a sequence has room: their
    ``start``, ``length`` and ids are then those of each part.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    (at,) = fresh(pieces.columns, "at")
    # Numbers hold only as long as the tasks' rows do: write them down once.
    pieces.withColumn(at, F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    staged = spark.read.parquet(f"{folder}/pieces")
    # The number names a piece, so sequences are dealt without its ids.
    _dealt(staged.select("length", F.col(at).alias("piece")), ids is not None).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    same = staged[at] == places["piece"]
    values = {c: staged[c] for c in pieces.columns if c.lower() not in ("sequence_id", "offset")}
    if ids is not None:
        skip, part = places["skip"], places["part"]
        cut = F.substring(staged[ids], (4 * skip + 1).cast("int"), (4 * part).cast("int"))
        values |= {"start": staged["start"] + skip, "length": part, ids: cut}
    kept = [value.alias(name) for name, value in values.items()]
    return staged.join(places, same).select(*kept, places["sequence_id"], places["offset"])


def _dealt(pieces: DataFrame, cut: bool) -> DataFrame:
    """``pieces`` (length, piece) or their parts (``skip``, ``part``) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    # The upper bits of a number are its task's, so a piece's place among the task's pieces of its length needs no large group.
    pieces = pieces.withColumn("task", F.shiftright("piece", 33))
    place = F.row_number().over(Window.partitionBy("length", "task").orderBy("piece")) - 1
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    demand = np.zeros(SEQUENCE + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        demand[row["length"]] = row["n"]
    size_of = round_lengths(demand)
    where = plan(np.bincount(size_of, demand, SEQUENCE + 1).astype(np.int64), cut)
    # One row for each length, and some for each of the SIZES: neither grows with the corpus.
    sizes = F.broadcast(spark.createDataFrame(list(enumerate(size_of.tolist())), "length long, size long"))
    columns = "of long, first long, end long, copies long, sequence long, before long, skip long, take long"
    where = F.broadcast(spark.createDataFrame(where, columns))
    base = F.coalesce(F.sum("n").over(_earlier("size", "length", "task")), F.lit(0))
    ranked = pieces.withColumn("place", place).join(counts.join(sizes, "length").withColumn("base", base).drop("n"), ["length", "task"]).withColumn(
        "rank", F.col("base") + F.col("place"))
    placed = ranked.join(where, (F.col("size") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    nth = F.col("rank") - F.col("first")
    placed = placed.withColumns({
        "sequence_id": F.col("sequence") + F.floor(nth / F.col("copies")),
        "slot": F.col("before") + nth % F.col("copies"),
        "part": F.least("take", F.col("length") - F.col("skip"))}).where("part > 0")
    offset = F.coalesce(F.sum("part").over(_earlier("sequence_id", "slot")), F.lit(0))
    return placed.select("piece", "skip", "part", "sequence_id", offset.alias("offset"))


def _earlier(by: str, *order: str) -> WindowSpec:
    return Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
