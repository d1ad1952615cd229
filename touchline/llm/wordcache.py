"""A bounded memory of encoded words: a corpus repeats most of its words, so each is encoded once in a while."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse


class WordCache(dict):
    """Maps a word to its ids as little-endian 32-bit integers, encoding unknown words together.

    It holds two generations. Once the newer one takes about ``most`` bytes, the older one
    goes; a word that is met again moves to the newer one.
    """

    #: What an entry takes beside its characters and ids.
    ENTRY = 190

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], most: int = 60 << 20) -> None:
        super().__init__()
        self.encode, self.most, self.older, self.size = encode, most, {}, 0

    def turn(self) -> None:
        """Let the older generation go if the newer one is full."""
        if self.size >= self.most:
            self.older, self.size = dict(self), 0
            self.clear()

    def __missing__(self, word: str) -> bytes:
        """The ids of a word that the newer generation lacks, which are kept."""
        ids = self.older.get(word)
        if ids is None:
            (ids,) = self.encode([word])
        self[word] = ids
        self.size += self.ENTRY + len(word) + len(ids)
        return ids

    def all(self, words: Iterable[str]) -> Callable[[str], bytes]:
        """A lookup that knows every one of ``words``."""
        self.turn()
        known, unknown = len(self), []
        for word in set(filterfalse(self.__contains__, words)):
            ids = self.older.get(word)
            if ids is None:
                unknown.append(word)
            else:
                self[word] = ids
                self.size += len(word) + len(ids)
        for word, ids in zip(unknown, self.encode(unknown), strict=True):
            self[word] = ids
            self.size += len(word) + len(ids)
        self.size += self.ENTRY * (len(self) - known)
        return self.__getitem__


def blocks(texts: Iterable[str | None], most: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in order (null as empty), in lists of about ``most`` characters or one longer text."""
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= most:
            yield held
            held, size = [], 0
    if held:
        yield held
