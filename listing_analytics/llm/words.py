"""Words and word sequences of a text as 64-bit hashes, for use inside Python tasks.

Two word rules are in use.  Both lower-case A-Z only, so a word never
depends on a locale:

* ``SPACED``: whatever stands between ASCII white space;
* ``ALPHANUMERIC``: runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

_LOWER = bytes(range(256)).lower()
SPACED = _LOWER
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in _LOWER)

#: A text is cut into words this many bytes at a time, so that a very long one needs no list of all its words.
PIECE_BYTES = 1 << 20


def words(text: str | None, rule: bytes) -> Iterator[list[bytes]]:
    """The words of `text`, in lists that each cover about a megabyte of it."""
    data = (text or "").encode().translate(rule)
    start = 0
    while start < len(data):
        cut = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if cut < 0 else cut
        yield data[start:end].split()
        start = end


class WordHashes(dict):
    """Remembers the hash of each word seen; starts anew when it holds `limit` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None, rule: bytes) -> np.ndarray:
        """The hashes of all words of `text`, in order."""
        parts = [np.fromiter(map(self.__getitem__, part), np.uint64, len(part)) for part in words(text, rule)]
        return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words, in order; of the whole text if it has fewer words, of nothing if it has none."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs + hashes[k : len(hashes) - size + 1 + k])
    return runs
