"""A table of distinct words and their token ids.

Words repeat far more often than texts do. Where no token can cross a word's
border, it is enough to segment each distinct word once and to join the ids
back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import AnyStr

WORD_LIMIT = 64  # longer words hardly repeat, so they are not kept


class SegmentTable:
    """Ids of the words seen lately, as packed little-endian 16-bit numbers.

    Memory is bounded: once ``capacity`` words are held they become the older
    generation, and the generation before them is let go. Words still in use
    move to the new one. ``segment`` maps a list of words to their packed ids.
    """

    def __init__(self, segment: Callable[[list[AnyStr]], Sequence[bytes]], capacity: int = 600_000):
        self.segment = segment
        self.capacity = capacity
        self.recent: dict[AnyStr, bytes] = {}
        self.older: dict[AnyStr, bytes] = {}

    def ids(self, words: list[AnyStr]) -> list[bytes]:
        """The ids of each word."""
        found = list(map(self.recent.get, words))
        return self._complete(words, found) if None in found else found

    def encode(self, words: list[AnyStr]) -> bytes:
        """The ids of all ``words``, joined in their order."""
        return b"".join(self.ids(words))

    def _complete(self, words: list[AnyStr], found: list[bytes | None]) -> list[bytes]:
        missing = dict.fromkeys(word for word, ids in zip(words, found) if ids is None)
        unknown = []
        for word in missing:
            ids = self.older.get(word)
            if ids is None:
                unknown.append(word)
            else:
                missing[word] = ids
        if unknown:
            missing.update(zip(unknown, self.segment(unknown)))
        if len(self.recent) >= self.capacity:
            self.older, self.recent = self.recent, {}
        self.recent.update((word, ids) for word, ids in missing.items() if len(word) <= WORD_LIMIT)
        return [missing[word] if ids is None else ids for word, ids in zip(words, found)]
