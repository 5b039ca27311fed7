"""Splitting and hashing the words of whole Arrow text columns with numpy.

A word's hash is a polynomial over its bytes modulo 2**64, taken from prefix
sums, so no Python code runs per word.  Upper-case ASCII letters count as
their lower-case forms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


@dataclass
class Words:
    """Word hashes of consecutive texts: text ``i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache
def _codes(separators: bytes) -> np.ndarray:
    """A 64-bit value for each byte, 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The concatenated UTF-8 bytes of a column and each text's start and
    end in them; a null counts as an empty text."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE, prefix: int | None = None) -> Words:
    """Hash every word of every text, or its first ``prefix`` bytes.  Memory beyond the result is bounded
    by a slice of the bytes, however long a text is."""
    data, ends = text_bytes(texts)
    codes = _codes(separators)
    inside = (codes != 0)[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inside[begins]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    stops = ends[1:][ends[1:] > 0] - 1
    last[stops] = inside[stops]
    starts, lasts = np.flatnonzero(first), np.flatnonzero(last)
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        upto = max(done + 1, int(np.searchsorted(lasts, low + _SLICE)))
        size = int(lasts[upto - 1] + 1 - low)
        powers, inverses = _powers(1 << max(20, size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[low : low + size]] * powers[:size], out=sums[1:])
        a, b = starts[done:upto] - low, lasts[done:upto] - low + 1
        if prefix:
            b = np.minimum(b, a + prefix)
        hashes[done:upto] = (sums[b] - sums[a]) * inverses[a]
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, ends).astype(np.int64))


def word_places(data: np.ndarray, ends: np.ndarray, separators: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where in the bytes of ``text_bytes`` each word starts, its length and
    the text it belongs to."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    begins, stops = ~inside[:-2], ~inside[2:]
    begins[ends[:-1][ends[:-1] < len(data)]] = True
    stops[ends[1:][ends[1:] > 0] - 1] = True
    starts = np.flatnonzero(begins & inside[1:-1])
    lengths = np.flatnonzero(stops & inside[1:-1]) + 1 - starts
    return starts, lengths, np.searchsorted(ends, starts, side="right") - 1


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, one per start; the
    caller leaves out those that cross into the next text."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Views of the batches that hold up to ``most`` bytes of text each, or
    a single longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        shares = np.cumsum(lengths, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(shares)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)
