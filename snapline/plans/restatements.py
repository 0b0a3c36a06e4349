"""Which reported numbers have changed between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.plans.daily import SUBNET_DAILY_SQL

RESTATED_METRICS = ("alpha_price_tao", "market_cap_tao", "net_flow_tao", "price_7d_pct", "flow_zscore")
TOLERANCE = 1e-6


def _differs(old: Column, new: Column, tolerance: float) -> Column:
    apart = F.abs(old - new) > F.lit(tolerance) * F.greatest(F.abs(old), F.abs(new))
    return ~old.eqNullSafe(new) & (old.isNull() | new.isNull() | apart)


def changed_values(
    old: DataFrame, new: DataFrame, key: Sequence[str], metrics: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """One row per key and metric that changed: key, ``metric, old_value, new_value, is_new_day``.

    A value changed if exactly one version has it, or if both differ by more than ``tolerance`` of the
    larger one. A key that one version lacks has NULL values there; ``is_new_day`` tells that the old one
    lacks it. Swapping the versions swaps the values. Keys are unique and never NULL.
    """
    sides = [
        version.select(*key, F.struct(*[F.col(m).cast("double").alias(m) for m in metrics]).alias(side))
        for version, side in ((old, "old"), (new, "new"))
    ]
    both = sides[0].join(sides[1], list(key), "full")
    compared = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value"))
        for m in metrics
    ])
    rows = both.select(*key, F.col("old").isNull().alias("is_new_day"), F.explode(compared).alias("c"))
    changed = rows.where(_differs(F.col("c.old_value"), F.col("c.new_value"), tolerance))
    return changed.select(*key, "c.*", "is_new_day")


# --- Independent SQL check (DuckDB) ----------------------------------------------

REPORTED = "2025-11-17"


def _reported_only(sql: str) -> str:
    for table in ("pool_envelopes", "flow_envelopes", "subnet_envelopes"):
        sql = sql.replace(f"FROM {table})", f"FROM {table} WHERE dt <= '{REPORTED}')")
    return sql


_CHANGED = """
SELECT n.netuid, n.as_of_date, '{m}' AS metric, o.{m} AS old_value, n.{m} AS new_value, o.netuid IS NULL AS is_new_day
FROM new_fact n LEFT JOIN old_fact o ON o.netuid = n.netuid AND o.as_of_date = n.as_of_date
WHERE (o.{m} IS NULL) <> (n.{m} IS NULL) OR abs(o.{m} - n.{m}) > 1e-6 * greatest(abs(o.{m}), abs(n.{m}))"""

RESTATEMENTS_SQL = f"""
WITH old_fact AS MATERIALIZED ({_reported_only(SUBNET_DAILY_SQL)}),
new_fact AS MATERIALIZED (SELECT * FROM ({SUBNET_DAILY_SQL}) WHERE as_of_date <= '{REPORTED}')
{' UNION ALL '.join(_CHANGED.format(m=m) for m in RESTATED_METRICS)}"""
