"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections.abc import Iterable


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized(rows: Iterable, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(actual: Iterable, expected: Iterable, digits: int = 6) -> None:
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
