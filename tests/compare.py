"""Comparing a Spark result with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    return v


def rows_equal(actual: list[tuple], expected: list[tuple], digits: int = 6) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x, digits) for x in r) for r in actual)
    e = Counter(tuple(_norm(x, digits) for x in r) for r in expected)
    if a == e:
        return True, ""
    only_a = list((a - e).elements())[:5]
    only_e = list((e - a).elements())[:5]
    return False, f"{sum((a - e).values())} extra, {sum((e - a).values())} missing; extra {only_a}; missing {only_e}"
