"""Hashed word shingles of whole texts, computed over their UTF-8 bytes with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from touchline.llm.wordcache import blocks

#: Words are runs of bytes other than ASCII white space.
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0x100000001B3)
_INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads them evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_shingles(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text the 64-bit hashes of its runs of ``width`` words, in order and with repeats.

    A text with fewer words has one shingle of all of them; one without a word has none.
    """
    for block in blocks(texts):
        encoded = [x.encode("utf-8", "surrogatepass") for x in block]
        data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(data) and not space[0]:
            edges = np.append(0, edges)
        starts, ends = edges[::2], edges[1::2]
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * np.cumprod(powers)[:-1]))
        powers = np.full(len(data) + 1, _INVERSE)
        powers[0] = 1
        words = np.append(mixed((sums[ends] - sums[starts]) * np.cumprod(powers)[starts]), np.zeros(width, np.uint64))
        limits = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in encoded)]))
        for first, last in zip(limits[:-1], limits[1:], strict=True):
            count = last - first
            if count == 0:
                yield np.zeros(0, np.uint64)
                continue
            found = np.zeros(max(1, count - width + 1), np.uint64)
            for k in range(min(width, count)):
                found = mixed(found + words[first + k : first + k + len(found)] + np.uint64(k + 1))
            yield found
