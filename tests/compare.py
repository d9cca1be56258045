"""Comparing a Spark result with a reference result as multisets of rows, with doubles
compared to a relative tolerance and audit-stamp columns ignored."""

from __future__ import annotations

import datetime as dt
import decimal
import math

STAMPS = {"staged_at", "dwh_loaded_at", "fx_enriched_at", "mart_loaded_at"}


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, columns, digits: int = 9):
    keep = [i for i, c in enumerate(columns) if c not in STAMPS]
    out = [tuple(_norm(r[i], digits) for i in keep) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_same_rows(spark_df, duck_rel, digits: int = 6, rel: float = 1e-9):
    s_cols = spark_df.columns
    d_cols = [d[0] for d in duck_rel.description]
    assert [c for c in s_cols if c not in STAMPS] == [c for c in d_cols if c not in STAMPS], (s_cols, d_cols)
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_rows = duck_rel.fetchall()
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    a, b = normalized(s_rows, s_cols, 17), normalized(d_rows, d_cols, 17)

    def key(t):
        return tuple((x is None, str(type(x)), str(_norm(x, digits))) for x in t)

    a, b = sorted(a, key=key), sorted(b, key=key)
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mismatches, mismatches[:3]


def assert_rows_equal(left_df, right_df, digits: int = 6, rel: float = 1e-9):
    """Two Spark DataFrames hold the same multiset of rows (doubles within ``rel``)."""
    assert left_df.columns == right_df.columns, (left_df.columns, right_df.columns)
    cols = left_df.columns
    a = normalized([tuple(r) for r in left_df.collect()], cols, 17)
    b = normalized([tuple(r) for r in right_df.collect()], cols, 17)
    assert len(a) == len(b), (len(a), len(b))

    def key(t):
        return tuple((x is None, str(type(x)), str(_norm(x, digits))) for x in t)

    a, b = sorted(a, key=key), sorted(b, key=key)
    mismatches = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mismatches, mismatches[:3]
