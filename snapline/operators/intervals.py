"""Join events with the periods of the same key that contain them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Events of one key and week that one task may take; a busier week is dealt to several tasks.
ROWS_PER_PART = 1_000_000


def _week(at: Column) -> Column:
    return F.trunc(F.to_date(at), "week")


def join_containing_periods(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    at: str,
    start: str,
    end: str,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Every event with every period of its ``key`` that contains it: ``start <= at < end``.

    A NULL ``end`` is an open period. Both tables have ``key``; all other columns
    must differ. Both sides are cut into weeks, so that a key's events meet only periods of their week, and
    weeks in which a key has more than ``rows_per_part`` events are dealt to several tasks. There is at
    most one such week for every ``rows_per_part`` events, so their list is small enough to broadcast.
    """
    dated = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_week", _week(F.col(at)))
    groups = dated.groupBy(key, "_week").agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_part)).alias("_parts"))
    busy = F.broadcast(groups.where("_parts > 1"))
    others = [c for c in events.columns if c != key]
    dealt = dated.join(busy, [key, "_week"], "left").select(
        key, "_week", *others, F.coalesce(F.pmod(F.xxhash64(*others), F.col("_parts")), F.lit(0)).alias("_part")
    )
    weeks = groups.groupBy(key).agg(F.collect_set(F.struct("_week", "_parts")).alias("_weeks"))
    within = F.filter(
        "_weeks",
        lambda w: (w["_week"] >= _week(F.col(start))) & (F.col(end).isNull() | (w["_week"] <= _week(F.col(end)))),
    )
    cut = periods.join(weeks, key).select(*periods.columns, F.explode(within).alias("_w"))
    cut = cut.select(
        *periods.columns,
        F.col("_w._week").alias("_week"),
        F.explode(F.sequence(F.lit(0), F.col("_w._parts") - 1)).alias("_part"),
    )
    inside = (F.col(at) >= F.col(start)) & (F.col(end).isNull() | (F.col(at) < F.col(end)))
    return dealt.join(cut, [key, "_week", "_part"]).where(inside).drop("_week", "_part")
