"""Words of documents: runs of characters other than space, tab, line feed, vertical tab, form feed and return."""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

# For use in SQL regular expressions.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; none for a null text.  ``bytes.split`` breaks at the same six characters."""
    return text.encode().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.empty(0, np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return mixed(total)


def sha256_hex(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


class WordTable:
    """Looks up a row of numbers for each word of a text; ``score`` computes those of new words together.

    Holds up to ``limit`` distinct words and starts afresh beyond that.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray] | None, limit: int = 250_000):
        self.score, self.limit = score, limit
        self.place: dict[str, int] = {}
        self.values = None

    def _learn(self, split: list[list[str]]) -> None:
        new = {w for words in split for w in words} - self.place.keys()
        if len(self.place) + len(new) > self.limit:
            self.place, self.values = {}, None
            new = {w for words in split for w in words}
        if new:
            fresh = self.score(list(new))
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.values = fresh if self.values is None else np.concatenate([self.values, fresh])

    def rows(self, texts: pd.Series, split: Callable[[str | None], list[str]]) -> Iterator[np.ndarray]:
        """For each text the rows of its words, in order."""
        for first in range(0, len(texts), 250):
            words = [split(t) for t in texts.iloc[first : first + 250]]
            if self.score is None:
                yield from (np.empty((0, 1)) for _ in words)
                continue
            self._learn(words)
            for ws in words:
                yield self.values[[self.place[w] for w in ws]] if ws else np.empty((0, 1))
