"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None,
                     tol: float = 1e-9) -> None:
    """``actual`` (Spark) holds exactly the rows of ``expected``, matched by ``key``."""
    pdf = actual.toPandas() if hasattr(actual, "toPandas") else actual
    columns = columns or list(pdf.columns)
    assert list(pdf.columns) == columns, f"columns {list(pdf.columns)} != {columns}"
    got = {tuple(r[: len(key)]): r for r in rows_of(pdf, key + [c for c in columns if c not in key])}
    want = {tuple(r[: len(key)]): r for r in rows_of(expected, key + [c for c in columns if c not in key])}
    assert len(got) == len(pdf), "key is not unique in the result"
    missing = sorted(set(want) - set(got), key=str)[:5]
    extra = sorted(set(got) - set(want), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = [(k, got[k], want[k]) for k in want
           if not all(_same(a, b, tol) for a, b in zip(got[k], want[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
