"""Compare a Spark result with rows from an independent SQL query."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def assert_same_rows(df: DataFrame, expected_rows, columns=None, ordered=False, rel=1e-9):
    """Rows of ``df`` equal ``expected_rows`` (floats within a relative tolerance)."""
    got = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    if not ordered:
        got, exp = _sorted(got), _sorted(exp)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e), f"row {i}: {len(g)} columns, expected {len(e)}"
        for j, (a, b) in enumerate(zip(g, e)):
            assert _close(a, b, rel), f"row {i} column {j}: {a!r} != {b!r}\n got {g}\n exp {e}"


def _sorted(rows):
    def key(row):
        return tuple(_sort_value(v) for v in row)

    return sorted(rows, key=key)


def _sort_value(v):
    if v is None:
        return (1, "")
    if isinstance(v, float):
        return (0, "nan") if math.isnan(v) else (0, f"{round(v, 6):+030.9f}")
    if isinstance(v, dt.datetime):
        return (0, v.replace(tzinfo=None).isoformat())
    if isinstance(v, (int, bool)):
        return (0, f"{int(v):+030d}")
    return (0, str(v))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b
