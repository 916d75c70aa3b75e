"""Multiset comparison of query results, tolerant of float rounding and integer widths."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, decimal.Decimal(v).normalize() if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (3, round(v, 9))
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    return (5, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if va[0] == 3 and ve[0] == 3:
                assert math.isclose(va[1], ve[1], rel_tol=rel, abs_tol=1e-9), (ra, re_)
            elif va[0] in (2, 3) and ve[0] in (2, 3):
                assert math.isclose(float(va[1]), float(ve[1]), rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert va == ve, (ra, re_)
