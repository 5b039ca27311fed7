"""Order-insensitive comparison of result rows with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _normal(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for value in row:
        if value is None:
            key.append((1, ""))
        elif isinstance(value, float):
            key.append((0, f"{round(value, 6):+.6e}"))
        else:
            key.append((0, str(value)))
    return key


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, context: str = "") -> None:
    """``actual`` and ``expected`` are sequences of tuples; compared as
    multisets, doubles within ``rel``."""
    left = sorted(([_normal(v) for v in row] for row in actual), key=_sort_key)
    right = sorted(([_normal(v) for v in row] for row in expected), key=_sort_key)
    assert len(left) == len(right), f"{context}: {len(left)} rows, expected {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"{context}: row width {len(a)} vs {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"{context}: row {i} col {j}: {x!r} != {y!r}\n{a}\n{b}"
