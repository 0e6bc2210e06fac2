"""Multiset comparison of query results from Spark, DuckDB and pandas."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int = 6) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, columns=None, digits: int = 6) -> Counter:
    columns = columns or df.columns
    recs = df.select(*columns).collect()
    out = Counter()
    for r in recs:
        out[tuple(_norm(r[c], digits) for c in columns)] += 1
    return out


def duck_rows(con, sql: str, columns: list[str], digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for rec in rel.fetchall():
        d = dict(zip(names, rec))
        out[tuple(_norm(d[c], digits) for c in columns)] += 1
    return out


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.3f}") if isinstance(v, float) else (2, repr(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(actual: Counter, expected: Counter, label: str = "") -> None:
    if actual == expected:
        return
    a = sorted(actual.elements(), key=_sort_key)
    e = sorted(expected.elements(), key=_sort_key)
    if len(a) == len(e) and all(_close(x, y) for x, y in zip(a, e)):
        return
    missing = Counter({k: v for k, v in (expected - actual).items() if not any(_close(k, j) for j in actual)})
    extra = Counter({k: v for k, v in (actual - expected).items() if not any(_close(k, j) for j in expected)})
    if not missing and not extra and sum(actual.values()) == sum(expected.values()):
        return
    raise AssertionError(
        f"{label}: {sum(missing.values())} rows missing, {sum(extra.values())} unexpected\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
