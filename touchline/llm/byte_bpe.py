"""Byte-level BPE: encode whole texts by a file of ranked merges, and decode ids back to bytes.

A split pattern cuts a text into words; in each word the pair of neighbours with
the lowest rank is merged until no pair has one. Equal words have equal ids, so
each task encodes distinct words and looks up the rest.

Defined results: a null text encodes like an empty one, to no ids; no ids decode
to no bytes; null ids decode to null; a result column replaces one of its name.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import fresh
from touchline.llm.wordcache import WordCache, blocks

#: How the texts behind the rank file were cut into words before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank before white space or the end.
CLINGING = re.compile(r" (?:\s|\Z)")

#: Bytes beyond which a word is merged with a heap.
LONG = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """The merged byte strings of a rank file (base64 text and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word, by a heap of neighbours: time hardly grows faster than the length."""
    ends, before, after = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
    waiting: list[tuple[int, int, int]] = []

    def offer(at: int) -> None:
        if at >= 0 and after[at] < len(word):
            rank = ranks.get(word[at : ends[after[at]]])
            if rank is not None:
                heapq.heappush(waiting, (rank, at, ends[after[at]]))

    for at in range(len(word)):
        offer(at)
    while waiting:
        _, at, end = heapq.heappop(waiting)
        if ends[at] == 0 or after[at] >= len(word) or ends[after[at]] != end:
            continue  # a neighbour has merged meanwhile
        gone = after[at]
        ends[at], after[at], ends[gone] = end, after[gone], 0
        if after[at] < len(word):
            before[after[at]] = at
        offer(at)
        offer(before[at])
    ids, at = [], 0
    while at < len(word):
        ids.append(ranks[word[at : ends[at]]])
        at = after[at]
    return ids


class Merger:
    """Merges many distinct words side by side: each step merges the best pair of every word that has one."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.none = ranks, np.iinfo(np.int64).max
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], self.none)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        short = np.array([i for i, w in enumerate(words) if 0 < len(w) <= LONG], np.int64)
        ids = self.single[np.frombuffer(b"".join(words[i] for i in short), np.uint8)]
        sizes = np.array([len(words[i]) for i in short], np.int64)
        out = [b"" if len(w) <= LONG else np.array(merge_long(w, self.ranks), "<i4").tobytes() for w in words]
        pair = self._rank(ids, np.append(ids[1:], 0)) if len(ids) else ids
        pair[np.cumsum(sizes) - 1] = self.none
        while len(short):
            best = np.minimum.reduceat(pair, np.cumsum(sizes) - sizes)
            live = best < self.none
            if not live.all():
                kept = np.repeat(live, sizes)
                done = ids[~kept].astype("<i4").tobytes()
                end = 0
                for i, size in zip(short[~live].tolist(), (4 * sizes[~live]).tolist(), strict=True):
                    out[i] = done[end : (end := end + size)]
                short, sizes, best, ids, pair = short[live], sizes[live], best[live], ids[kept], pair[kept]
                if not len(short):
                    break
            found = np.flatnonzero(pair == np.repeat(best, sizes))
            of = np.repeat(np.arange(len(short)), sizes)[found]
            at = found[np.append(True, of[1:] != of[:-1])]
            ids[at], pair[at] = best, pair[at + 1]
            ids, pair = np.delete(ids, at + 1), np.delete(pair, at + 1)
            at -= np.arange(len(at))
            sizes = sizes - 1
            starts = np.cumsum(sizes) - sizes
            left, right = at[at > starts], at[at < starts + sizes - 1]
            pair[left - 1] = self._rank(ids[left - 1], ids[left])
            pair[right] = self._rank(ids[right], ids[right + 1])
        return out


class Encoder:
    """Encodes texts, remembering words.

    A text is cut at each blank that stands before another character than white
    space: no word of the split pattern crosses such a place, so the parts can be
    looked up one by one.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        merger, self.cut = Merger(ranks), regex.compile(PATTERN).findall
        # The second holds what texts are looked up in; its own unknown parts seldom meet the first again.
        self.words = WordCache(lambda words: merger([w.encode("utf-8", "replace") for w in words]), most=4 << 20)
        self.after_blank = WordCache(lambda parts: self.parts([f" {x}" for x in parts]), most=30 << 20)

    def parts(self, texts: list[str]) -> list[bytes]:
        cut = [self.cut(x) for x in texts]
        find = self.words.all(chain.from_iterable(cut))
        return [b"".join(map(find, words)) for words in cut]

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [[x] if CLINGING.search(x) else x.split(" ") for x in texts]
        first = self.parts([x[0] for x in cut])
        find = self.after_blank.all(chain.from_iterable(x[1:] for x in cut))
        return [start + b"".join(map(find, x[1:])) for start, x in zip(first, cut, strict=True)]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the ids of every whole text, an array of integers."""
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value  # it stays with the worker process, and so do the words of earlier tasks
        if "encoder" not in held:
            held["encoder"] = Encoder(held["ranks"])
        for batch in batches:
            found = [ids for block in blocks(x.as_py() for x in batch) for ids in held["encoder"](block)]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)])
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    (column,) = fresh(docs.columns, "token_ids")
    return docs.withColumn(column, ids(F.col(text))).drop(into).withColumnRenamed(column, into)


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for: their pieces, one after another."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.hex()
    # The pieces are one literal of the plan; an id is a place in it.
    known = F.split(F.lit(" ".join(pieces)), " ")
    joined = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(known, i)), ""))
    (column,) = fresh(docs.columns, "piece_bytes")
    return docs.withColumn(column, joined).drop(into).withColumnRenamed(column, into)
