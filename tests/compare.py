"""Order-insensitive comparison of Spark and DuckDB results with a float tolerance."""

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def _sort_key(row):
    return tuple((k[0], round(k[1], 6)) if k[0] == "f" else (k[0], str(k[1:])) for k in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "f" and b[0] == "v" or a[0] == "v" and b[0] == "f":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=rel, abs_tol=abs_)
    return a == b


def same_rows(spark_rows, duck_rows):
    """True when both hold the same multiset of rows (floats within 1e-9)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        return False
    return all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(left, right))
