"""Hashed character n-grams of whole texts, for classifiers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Characters handled at once; it bounds memory, not what is read of a text.
BLOCK = 1 << 19


def _pieces(texts: Iterable[str | None], reach: int) -> Iterator[tuple[int, str, int]]:
    """(row, characters, windows that start in them); a piece also holds ``reach`` characters of the next one."""
    for row, text in enumerate(texts):
        lowered = (text or "").lower()
        for at in range(0, len(lowered), BLOCK):
            piece = lowered[at : at + BLOCK + reach]
            yield row, piece, min(BLOCK, len(lowered) - at)


def hashed_grams(
    texts: Iterable[str | None], orders: tuple[int, ...], bits: int
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Blocks of (rows, starts, ends, hashes by order) over every window of every lower-cased text.

    The hashes of row ``rows[k]`` are ``hashes[o][starts[k]:ends[k]]``, each below
    ``2 ** bits``. A window that runs over the end of its text is padded. A long
    text spans several blocks; empty texts have no entry.
    """
    reach = max(orders) - 1
    held: list[tuple[int, str, int]] = []
    size = 0

    def block() -> tuple[list[int], np.ndarray, np.ndarray, list[np.ndarray]]:
        joined = "".join(piece + "\0" * (reach + 1) for _, piece, _ in held)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends_of = np.cumsum([len(piece) + reach + 1 for _, piece, _ in held])
        starts = np.concatenate([[0], ends_of[:-1]]).astype(np.int64)
        hashes, value = [], np.zeros(len(codes), np.uint32)
        for order in range(1, max(orders) + 1):
            value = value * np.uint32(0x01000193) + np.uint32(order)
            value[: len(codes) - order + 1] ^= codes[order - 1 :]
            if order in orders:
                mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x9E3779B1)
                hashes.append((mixed >> np.uint32(32 - bits)).astype(np.int32))
        return [row for row, _, _ in held], starts, starts + np.array([n for _, _, n in held]), hashes

    for item in _pieces(texts, reach):
        held.append(item)
        size += len(item[1])
        if size >= BLOCK:
            yield block()
            held, size = [], 0
    if held:
        yield block()


def distinct_grams(texts: Iterable[str | None], orders: tuple[int, ...], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, hashes not yet given for this row), in the order of rows; a long text may come in several parts."""
    last = np.full(1 << bits, -1, np.int64)
    place = np.zeros(1 << bits, np.int32)
    for rows, starts, ends, hashes in hashed_grams(texts, orders, bits):
        for row, start, end in zip(rows, starts, ends, strict=True):
            found = np.concatenate([h[start:end] for h in hashes]) if len(hashes) > 1 else hashes[0][start:end]
            found = found[last[found] != row]
            order = np.arange(len(found), dtype=np.int32)
            place[found] = order
            found = found[place[found] == order]
            last[found] = row
            yield row, found
