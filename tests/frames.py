"""Compare a Spark result with an expected result, ignoring row order."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Row


def _plain(value):
    if isinstance(value, Row):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def normalise(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c], utc=True).dt.as_unit("us").astype("int64")
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: repr(_plain(v)) if not isinstance(v, str) and v is not None
                                else v)
    rows = [tuple(None if v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v))
                  else v for v in row) for row in out.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v) if not isinstance(v, float) else
                                             f"{v:.9e}") for v in r))


def _same(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def difference(got: pd.DataFrame, want: pd.DataFrame) -> str | None:
    """None when both frames hold the same rows and columns, else a description."""
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(normalise(got), normalise(want)):
        if not all(_same(x, y) for x, y in zip(a, b)):
            return f"row {a} != {b}"
    return None
