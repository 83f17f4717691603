"""Compare a Spark result with a pandas frame (usually a DuckDB oracle)."""

from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):  # DuckDB hands dates to pandas as midnights
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, np.ndarray):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return None
    return v


def _rows(pdf: pd.DataFrame, digits: int) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(_coarse(v))) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, digits: int = 9, rel: float = 1e-6):
    """Columns equal by name and order; rows equal as a multiset (or in order)."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got, digits), _rows(expected, digits)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y, rel), f"row {i}: {x} != {y}"
