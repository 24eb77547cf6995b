"""Order-insensitive row comparison with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return ("nan",) if v != v else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def _close(a, b, tol: float) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, tol):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(got, want, tol: float = 1e-9) -> None:
    a = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, tol), f"{x} != {y}"
