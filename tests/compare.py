"""Order-insensitive comparison of query results with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if v is not None and type(v).__name__ == "NaTType":
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if type(v).__module__ == "numpy":
        return v.item()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9):
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                assert x.replace(tzinfo=None) == y.replace(tzinfo=None), (ra, re_)
            else:
                assert x == y, (ra, re_)
