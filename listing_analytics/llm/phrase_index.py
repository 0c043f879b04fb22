"""An FM-index over word ids: finds word sequences in a shard of documents.

The index holds the words before each suffix in suffix order as a wavelet
matrix (one bit vector with counted blocks for each bit of a word id) and the
text position of every `STEP`-th word.  A search extends each phrase backwards
word by word and narrows its range of suffixes with two ranks a step, for all
phrases at once.
"""

from __future__ import annotations

import numpy as np

#: Every this many words a suffix's place in the text is stored.
STEP = 8


class Bits:
    """A bit vector with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1

    def ones(self, end: np.ndarray) -> np.ndarray:
        rest = self.words[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[end >> 6] + np.bitwise_count(rest)


class WaveletMatrix:
    """A sequence of small numbers with access to an item and its count before any place."""

    def __init__(self, sequence: np.ndarray, width: int):
        self.levels = []
        for shift in range(width - 1, -1, -1):
            bits = (sequence >> shift) & 1 == 1
            self.levels.append((shift, Bits(bits)))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])

    def rank(self, item: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each item stands before its `end`."""
        start = np.zeros_like(end)
        for shift, bits in self.levels:
            one = (item >> shift) & 1 == 1
            ones_start, ones_end = bits.ones(start), bits.ones(end)
            start = np.where(one, bits.zeros + ones_start, start - ones_start)
            end = np.where(one, bits.zeros + ones_end, end - ones_end)
        return end - start

    def get_with_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The item at each place and how often it stands before that place."""
        item, start = np.zeros_like(at), np.zeros_like(at)
        for _, bits in self.levels:
            one = bits.get(at)
            ones_start, ones_at = bits.ones(start), bits.ones(at)
            start = np.where(one, bits.zeros + ones_start, start - ones_start)
            at = np.where(one, bits.zeros + ones_at, at - ones_at)
            item = item * 2 + one
        return item, at - start


def suffix_order(sequence: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in ascending order; the last item of `sequence` must be smaller than all others.

    Each round doubles the number of items by which suffixes are ordered and
    sorts only those that still tie with others.
    """
    n = len(sequence)
    rank = sequence.astype(np.int64)
    span, ties = 0, np.arange(n)
    while len(ties):
        if span:
            after = np.minimum(ties + span, n - 1)
            keys = (rank[ties] << 32) | rank[after]
        else:
            keys, span = rank << 32, 1
            keys[:-1] |= rank[1:]
        order = np.argsort(keys)
        ties, keys = ties[order], keys[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        if span == 1:
            first = heads[group]
        else:
            # Groups that tied before keep their first place; the parts follow in order.
            old = keys >> 32
            old_head = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
            within = np.arange(len(ties)) - np.repeat(old_head, np.diff(np.append(old_head, len(ties))))
            first = old + within[heads][group]
        rank[ties] = first
        size = np.diff(np.append(heads, len(ties)))
        ties = ties[size[group] > 1]
        span *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class PhraseIndex:
    """The FM-index of one shard, given as its documents' word hashes."""

    def __init__(self, documents: list[np.ndarray]):
        # Id 0 ends the shard and 1 ends a document, so no phrase reaches across documents.
        self.words, ids = np.unique(np.concatenate(documents), return_inverse=True)
        lengths = np.array([len(d) for d in documents])
        self.starts = np.concatenate([[0], np.cumsum(lengths + 1)])
        text = np.ones(self.starts[-1] + 1, np.int64)
        text[np.delete(np.arange(self.starts[-1]), self.starts[1:] - 1)] = ids + 2
        text[-1] = 0
        order = suffix_order(text)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(self.words) + 2))])
        self.before = WaveletMatrix(text[order - 1], int(len(self.words) + 1).bit_length())
        marked = order % STEP == 0
        self.marked, self.places = Bits(marked), order[marked]

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence as (phrase number, place); row i of `phrases` ends with the `lengths[i]` word hashes of phrase i."""
        ids = np.searchsorted(self.words, phrases)
        known = self.words[np.minimum(ids, len(self.words) - 1)] == phrases if len(self.words) else np.zeros(phrases.shape, bool)
        column = np.arange(phrases.shape[1])[None, :]
        live = np.flatnonzero((known | (column < phrases.shape[1] - lengths[:, None])).all(axis=1) & (lengths > 0))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.smaller[-1])
        for k in range(phrases.shape[1]):
            going = lengths[live] > k
            item = ids[live[going], phrases.shape[1] - 1 - k] + 2
            low[going] = self.smaller[item] + self.before.rank(item, low[going])
            high[going] = self.smaller[item] + self.before.rank(item, high[going])
            some = low < high
            live, low, high = live[some], low[some], high[some]
        count = high - low
        phrase = np.repeat(live, count)
        row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        return phrase, self._places(row)

    def _places(self, row: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start: go back word by word to a stored place."""
        place, steps = np.zeros_like(row), 0
        open_rows = np.arange(len(row))
        while len(open_rows):
            at = row[open_rows]
            stored = self.marked.get(at)
            place[open_rows[stored]] = self.places[self.marked.ones(at[stored])] + steps
            open_rows, at = open_rows[~stored], at[~stored]
            item, rank = self.before.get_with_rank(at)
            row[open_rows] = self.smaller[item] + rank
            steps += 1
        return place
