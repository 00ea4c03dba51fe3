"""Row comparison between a Spark result and an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _key(row):
    return tuple(
        (0, 0.0, "") if v is None
        else (1, round(float(v), 6), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
        else (2, 0.0, repr(v))
        for v in row
    )


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-9,
                     columns: list[str] | None = None) -> None:
    cols = columns or list(expected.columns)
    assert list(actual.columns)[: len(cols)] == cols or set(cols) <= set(actual.columns), (list(actual.columns), cols)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
