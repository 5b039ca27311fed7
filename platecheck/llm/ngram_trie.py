"""An n-gram trie in Elias-Fano coded levels that can be memory-mapped.

Each level holds the last words of its n-grams, sorted within their context,
as one rising sequence ``context * vocabulary + word``, next to quantised log
probabilities.  A second rising sequence points from each context to its
first follower.  A lookup finds the context's range and then searches it for
the first word that isn't smaller.
"""

from __future__ import annotations

import os

import numpy as np

ABSENT = np.uint16(0xFFFF)
_STEPS = 4096  # of the quantised log10, in a unit


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as 16-bit steps of their negative log10."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log10(p) * _STEPS), 0xFFFE).astype(np.uint16)


def probability(codes: np.ndarray, absent: float) -> np.ndarray:
    return np.where(codes == ABSENT, absent, 10.0 ** (codes / -_STEPS))


class EliasFano:
    """A rising sequence of integers: the low bits of each value are packed,
    the high parts are the gaps between the ones of a bit string."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, width: int):
        self.low, self.high, self.ones, self.width = low, high, ones, width

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n, most = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (most // max(n, 1)).bit_length() - 1)
        parts = values >> np.uint64(width)
        bits = np.zeros((n + (most >> width)) // 64 * 64 + 64, np.uint8)
        bits[parts.astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        low = np.zeros(n * width // 64 + 2, np.uint64)
        rest, at = values & np.uint64((1 << width) - 1), np.arange(n, dtype=np.uint64) * np.uint64(width)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(low, word, rest << shift)
        over = shift + np.uint64(width) > 64
        np.bitwise_or.at(low, word[over] + 1, rest[over] >> (np.uint64(64) - shift[over]))
        return cls(low, high, ones, width)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at an array of positions."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        rank = (index - self.ones[word]).astype(np.uint64)  # ones to skip in that word
        bits, place = self.high[word], np.zeros(len(index), np.uint64)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count((bits >> place) & np.uint64((1 << half) - 1)).astype(np.uint64)
            skip = below <= rank
            rank = np.where(skip, rank - below, rank)
            place += skip.astype(np.uint64) * np.uint64(half)
        part = word.astype(np.uint64) * np.uint64(64) + place - index.astype(np.uint64)
        at = index.astype(np.uint64) * np.uint64(self.width)
        first, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        spill = np.where(shift > 0, self.low[first + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        rest = ((self.low[first] >> shift) | spill) & np.uint64((1 << self.width) - 1)
        return ((part << np.uint64(self.width)) | rest).astype(np.int64)

    def successor(self, low: np.ndarray, high: np.ndarray, target: np.ndarray) -> np.ndarray:
        """In each range, the position of the first value that isn't smaller
        than the target, or the range's end."""
        low, high = low.copy(), high.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            small = self[middle] < target[open_]
            low[open_[small]] = middle[small] + 1
            high[open_[~small]] = middle[~small]
        return low

    def arrays(self, name: str) -> dict[str, np.ndarray]:
        return {f"{name}.low": self.low, f"{name}.high": self.high, f"{name}.ones": self.ones, f"{name}.width": np.array([self.width])}


class NgramTrie:
    """Levels of n-grams from 1 word up.  ``levels[n - 1]`` has the words,
    the pointers from the level before (none for the first) and one array of
    codes for each quantity kept."""

    def __init__(self, vocabulary: int, levels: list[tuple[EliasFano, EliasFano | None, list[np.ndarray]]]):
        self.vocabulary, self.levels = vocabulary, levels

    @classmethod
    def of(cls, vocabulary: int, ngrams: list[tuple[np.ndarray, list[np.ndarray]]]) -> NgramTrie:
        """``ngrams[n - 1]``: the sorted n-grams as numbers in base
        ``vocabulary``, and their codes.  Each one's context must be in the
        level before it."""
        linked, before = [], None
        for keys, codes in ngrams:
            context = 0 if before is None else np.searchsorted(before, keys // vocabulary)
            linked.append((context * vocabulary + keys % vocabulary, codes))
            before = keys
        return cls.linked(vocabulary, linked)

    @classmethod
    def linked(cls, vocabulary: int, ngrams: list[tuple[np.ndarray, list[np.ndarray]]]) -> NgramTrie:
        """The same from sorted numbers ``context * vocabulary + word``, where
        ``context`` is a place in the level before, so that n-grams of a large
        vocabulary fit 63 bits too."""
        levels, before = [], 0
        for keys, codes in ngrams:
            first = np.searchsorted(keys, np.arange(before + 1) * vocabulary) if levels else None
            levels.append((EliasFano.of(keys), None if first is None else EliasFano.of(first), codes))
            before = len(keys)
        return cls(vocabulary, levels)

    def save(self, folder: str) -> None:
        for n, (words, first, codes) in enumerate(self.levels):
            arrays = words.arrays("words") | (first.arrays("first") if first else {})
            for name, array in (arrays | {f"codes{k}": c for k, c in enumerate(codes)}).items():
                np.save(os.path.join(folder, f"{n}.{name}.npy"), array)

    @classmethod
    def open(cls, folder: str, vocabulary: int) -> NgramTrie:
        """Map the levels that ``save`` wrote, without reading them."""

        def sequence(n: int, name: str) -> EliasFano:
            low, high, ones, width = (mapped(f"{n}.{name}.{part}.npy") for part in ("low", "high", "ones", "width"))
            return EliasFano(low, high, ones, int(width[0]))

        def mapped(name: str) -> np.ndarray:
            return np.load(os.path.join(folder, name), mmap_mode="r")

        files, levels = set(os.listdir(folder)), []
        while f"{len(levels)}.words.low.npy" in files:
            n = len(levels)
            codes = [mapped(f"{n}.codes{k}.npy") for k in range(9) if f"{n}.codes{k}.npy" in files]
            levels.append((sequence(n, "words"), sequence(n, "first") if n else None, codes))
        return cls(vocabulary, levels)

    def find(self, keys: np.ndarray, order: int) -> list[np.ndarray]:
        """The codes of n-grams of ``order`` words, ``ABSENT`` where the trie
        has none."""
        node = np.zeros(len(keys), np.int64)
        for n in range(order):
            node = self.follow(n, node, keys // self.vocabulary ** (order - 1 - n) % self.vocabulary)
        return self.codes(order - 1, node)

    def follow(self, level: int, node: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The places in a level of n-grams that add a word to those at places
        ``node`` of the level before; -1 where the trie has none."""
        words, first, _ = self.levels[level]
        ask = np.flatnonzero(node >= 0)
        low = first[node[ask]] if first else np.zeros(len(ask), np.int64)
        high = first[node[ask] + 1] if first else np.full(len(ask), int(words.ones[-1]))
        target = word[ask] + (node[ask] * self.vocabulary if first else 0)
        place = words.successor(low, high, target)
        hit = place < high
        hit[hit] = words[place[hit]] == target[hit]
        found = np.full(len(node), -1)
        found[ask[hit]] = place[hit]
        return found

    def codes(self, level: int, node: np.ndarray) -> list[np.ndarray]:
        """The codes at places of a level, ``ABSENT`` for -1."""
        out = []
        for code in self.levels[level][2]:
            out.append(np.full(len(node), ABSENT))
            out[-1][node >= 0] = code[node[node >= 0]]
        return out
