"""A learned index from the rank of a rising sequence to its value.

Straight lines predict the values; what they miss is stored in one byte a
value.  Lookups are exact.
"""

from __future__ import annotations

import numpy as np

MAX_ERROR = 127


class RankIndex:
    """``index[ranks]`` gives the values of a non-decreasing sequence.

    Lines run from a segment's first value to its last.  A segment whose line
    misses a value by more than ``MAX_ERROR`` is halved until none does; one
    of two values never misses."""

    def __init__(self, values: np.ndarray, longest: int = 1 << 14) -> None:
        n = len(values)
        self.residuals = np.zeros(n, np.int8)
        starts, slopes = [], []
        todo = np.arange(0, n, longest)
        stops = np.minimum(todo + longest, n)
        while len(todo):
            lengths = stops - todo
            slope = (values[stops - 1] - values[todo]) / np.maximum(lengths - 1, 1)
            offsets = np.cumsum(lengths) - lengths
            inside = np.arange(lengths.sum()) - np.repeat(offsets, lengths)
            ranks = np.repeat(todo, lengths) + inside
            missed = values[ranks] - np.repeat(values[todo], lengths) - np.rint(np.repeat(slope, lengths) * inside).astype(np.int64)
            good = np.maximum.reduceat(np.abs(missed), offsets) <= MAX_ERROR
            fits = np.repeat(good, lengths)
            self.residuals[ranks[fits]] = missed[fits]
            starts.append(todo[good])
            slopes.append(slope[good])
            middle = (todo[~good] + stops[~good]) // 2
            todo, stops = np.concatenate([todo[~good], middle]), np.concatenate([middle, stops[~good]])
        found = np.concatenate(starts) if starts else np.zeros(0, np.int64)
        order = np.argsort(found)
        self.starts = found[order]
        self.slopes = np.concatenate(slopes)[order] if slopes else np.zeros(0)
        self.bases = values[self.starts]

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        ahead = np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)
        return self.bases[segment] + ahead + self.residuals[ranks]
