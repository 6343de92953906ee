"""Row-set comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

TOLERANCE = 1e-9


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return ("v", v)


def _key(row):
    return tuple(
        (0, "") if v is None else (1, repr(round(v[1], 6)) if v[0] == "f" else repr(v)) for v in map(_norm, row)
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= TOLERANCE * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def differences(got, expected, limit: int = 3) -> list[str]:
    """Describe how two row collections differ (empty when they hold the same rows)."""
    a = sorted((tuple(r) for r in got), key=_key)
    b = sorted((tuple(r) for r in expected), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} != {len(b)}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out
