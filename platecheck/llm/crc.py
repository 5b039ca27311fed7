"""CRC-32 of many short byte runs and of their concatenations with numpy.

The checksum of two runs one after the other follows from their checksums and
the length of the second, so runs of words need no second look at their bytes.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

_SHORT = 64


@lru_cache
def _step_table() -> np.ndarray:
    """What one byte does to the register: the reflected polynomial applied
    eight times to each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ (np.uint32(0xEDB88320) * (table & np.uint32(1)))
    return table


def _apply(tables: np.ndarray, values: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """Apply a linear map, given by its values for each byte of a register;
    with ``rows``, a map of its own to each value."""
    total = np.zeros_like(values)
    for k in range(4):
        byte = (values >> np.uint32(8 * k)) & np.uint32(255)
        total ^= tables[k][byte] if rows is None else tables[rows, k, byte]
    return total


@lru_cache
def _short_shifts() -> np.ndarray:
    """For each length under ``_SHORT``, the map that appends zero bytes."""
    shifts = np.empty((_SHORT, 4, 256), np.uint32)
    shifts[0] = np.arange(256, dtype=np.uint32) << (np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None])
    for n in range(1, _SHORT):
        before = shifts[n - 1]
        shifts[n] = _step_table()[before & np.uint32(255)] ^ (before >> np.uint32(8))
    return shifts


@lru_cache
def _long_shift(power: int) -> np.ndarray:
    """The map that appends ``_SHORT * 2 ** power`` zero bytes."""
    half = _long_shift(power - 1) if power else _short_shifts()[_SHORT // 2]
    return _apply(half, half)


def join_crcs(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of runs that consist of a first and a second part; ``length``
    is that of the second."""
    moved = _apply(_short_shifts(), first, length % _SHORT)
    rest, power = length // _SHORT, 0
    while rest.any():
        odd = np.flatnonzero(rest & 1)
        moved[odd] = _apply(_long_shift(power), moved[odd])
        rest, power = rest >> 1, power + 1
    return moved ^ second


def crc_of_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each run of bytes.  Short runs advance together, byte by
    byte; the few long ones go through ``zlib``."""
    short = np.minimum(lengths, _SHORT).astype(np.uint8)
    order = np.argsort(short, kind="stable")[::-1]
    position = starts[order]
    # How many runs have more than k bytes; they come first.
    alive = len(order) - np.cumsum(np.bincount(short, minlength=_SHORT + 1))
    register = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(_SHORT):
        n = int(alive[k])
        if n == 0:
            break
        now = register[:n]
        register[:n] = _step_table()[(now ^ data[position[:n] + k]) & np.uint32(255)] ^ (now >> np.uint32(8))
    crcs = np.empty_like(register)
    crcs[order] = ~register
    for i in np.flatnonzero(lengths > _SHORT):
        crcs[i] = zlib.crc32(data[starts[i] : starts[i] + lengths[i]])
    return crcs
