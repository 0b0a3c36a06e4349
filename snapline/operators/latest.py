"""Keep one whole row per key: the greatest by a given ordering.

Implemented as an aggregate of ``max(struct(order..., rest...))`` rather than a
``row_number()`` window: the aggregate runs a partial (map-side) step before
the shuffle, so a key that holds a large share of the rows collapses to one
row per task before anything moves, and no partition ever holds a whole group.

Ties are broken deterministically: after the ordering columns, the remaining
columns are compared in their column order, larger first, NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    ``keys`` may be column names or expressions (then ``key_names`` names them).
    ``columns`` are the value columns kept, in output order (default: every
    column that is not a key). Output: keys, then ``columns``.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    names = list(key_names) if key_names else [k for k in keys if isinstance(k, str)]
    if len(names) != len(key_cols):
        raise ValueError("name every key expression in key_names")
    if columns is None:
        columns = [c for c in df.columns if c not in names]
    rest = [c for c in columns if c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    reduced = df.groupBy(*[c.alias(n) for c, n in zip(key_cols, names)]).agg(
        F.max(packed).alias("_best")
    )
    return reduced.select(*names, *[F.col("_best").getField(c).alias(c) for c in columns])
