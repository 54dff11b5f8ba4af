"""Order-insensitive comparison of result rows with a float tolerance."""

import datetime
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (datetime.datetime, datetime.date)):
        return (3, v.isoformat())
    return (4, repr(v))


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(expected, actual, rel=1e-9):
    """True when both row lists hold the same rows, in any order."""
    if len(expected) != len(actual):
        return False
    ea = sorted((tuple(r) for r in expected), key=lambda r: tuple(_key(v) for v in r))
    aa = sorted((tuple(r) for r in actual), key=lambda r: tuple(_key(v) for v in r))
    for x, y in zip(ea, aa):
        if len(x) != len(y) or not all(_close(a, b, rel) for a, b in zip(x, y)):
            return False
    return True
