"""Comparing a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

REL_TOL = 1e-9


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def diff_rows(left: list, right: list, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they match)."""
    lrows = sorted((tuple(_norm(v) for v in r) for r in left), key=_sort_key)
    rrows = sorted((tuple(_norm(v) for v in r) for r in right), key=_sort_key)
    problems = []
    if len(lrows) != len(rrows):
        problems.append(f"row counts differ: {len(lrows)} vs {len(rrows)}")
    for a, b in zip(lrows, rrows):
        if len(a) != len(b) or not all(_equal(x, y) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) >= limit:
                break
    return problems
