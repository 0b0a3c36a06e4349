"""Global positions and ranks without funnelling all rows through one task.

A window with no ``partitionBy`` sorts every row in a single task. Here ``orderBy``
range-partitions and sorts the rows, ``monotonically_increasing_id`` numbers
them within each sorted partition, the sorted rows are checkpointed so every consumer
sees the same numbering, and a running sum over the per-partition counts (one row
per partition) turns local numbers into global positions.

SQL ``rank()`` (ties share the smallest position, gaps follow) takes the first
position of each value within each partition, then the least of those. All joins on
values carry the partition as well, so a value that a large share of the rows
has is split over as many keys as partitions hold it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _numbered(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Rows with their sorted partition ``_part`` and 1-based global position ``_pos``."""
    rows = cut_lineage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        rows.join(F.broadcast(offsets), "_part")
        .withColumn("_pos", F.col("_off") + local + F.lit(1))
        .select(*df.columns, "_part", "_pos")
    )


def with_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position", kind: str = "int"
) -> DataFrame:
    """Add a 1-based position column following ``order`` (make it total for stable output).

    ``kind`` is the position's type: ``int`` for report positions, ``bigint``
    where positions may pass 2**31 (ranks over the whole fact).
    """
    return _numbered(df, order).select(*df.columns, F.col("_pos").cast(kind).alias(name))


def rank_ascending(
    df: DataFrame,
    value: str,
    name: str = "rank",
    group: Sequence[str] = (),
    count_name: str | None = None,
) -> DataFrame:
    """SQL ``rank()`` by ascending ``value`` with NULLs last, optionally within groups.

    rank = 1 + number of rows of the group with a strictly smaller non-NULL
    value; NULL values rank after all others at 1 + the number of non-NULL
    values. Ties share a rank and leave gaps. Optionally adds the group's row
    count as ``count_name``. All columns of ``df`` pass through.
    """
    keys = [*group, value]
    # The hash lets the range partitioning cut through the rows of one value.
    order = [
        *[F.col(g).asc_nulls_first() for g in group], F.col(value).asc_nulls_last(), F.xxhash64(*df.columns)
    ]
    rows = _numbered(df, order)
    runs = rows.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    ranks = runs.withColumn("_first", F.min("_first").over(Window.partitionBy(*keys)))
    if group:
        groups = runs.groupBy(*group).agg(F.min("_first").alias("_start"), F.sum("_n").alias("_total"))
        ranks = _join_on(ranks, groups, group)
        rank, total = F.col("_first") - F.col("_start") + F.lit(1), F.col("_total")
    else:
        rank, total = F.col("_first"), F.lit(rows.count() if count_name else 0)
    found = [rank.cast("long").alias(name)]
    if count_name:
        found.append(total.cast("long").alias(count_name))
    return _join_on(rows, ranks.select("_part", *keys, *found), ["_part", *keys]).drop("_part", "_pos")


def _join_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on NULL-safe equality of ``keys``, keeping the left key columns."""
    right = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    matches = F.lit(True)
    for k in keys:
        matches = matches & F.col(k).eqNullSafe(F.col(f"_right_{k}"))
    return left.join(right, matches).drop(*[f"_right_{k}" for k in keys])


def approx_rank_ascending(
    df: DataFrame,
    value: str,
    name: str = "approx_rank",
    probes: int = 1000,
    accuracy: int = 100_000,
) -> DataFrame:
    """Approximate ascending rank without ordering all values together.

    A quantile sketch (``percentile_approx``) of the non-NULL values gives
    ``probes - 1`` cut points, a bounded list the driver turns into bucket
    boundaries. Each row then finds, by binary search, how many cut points lie
    strictly below its value; ``1 + round(k * n / probes)`` estimates the rank.
    The error is at most about ``n / probes + n / accuracy`` positions (0.1%
    of the rows by default), and a smaller value never gets a larger rank.
    NaN ranks after every number and NULL after every non-NULL value, exactly.
    """
    from pyspark.ml.feature import Bucketizer

    numbers = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    cuts = [i / probes for i in range(1, probes)]
    stats = numbers.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, cuts, accuracy).alias("cuts"),
    ).first()
    n_numbers = int(stats["n"])
    n_nan = df.where(F.isnan(value)).count()
    if n_numbers == 0:
        estimate = F.lit(1).cast("long")
    else:
        sorted_cuts = sorted(float(c) for c in stats["cuts"])
        distinct = sorted(set(sorted_cuts))
        at_or_below = [sum(1 for c in sorted_cuts if c <= u) for u in distinct]
        splits = [float("-inf"), *distinct, float("inf")]
        bucketed = Bucketizer(
            splits=splits, inputCol="_v", outputCol="_b", handleInvalid="keep"
        )
        df = bucketed.transform(df.withColumn("_v", F.col(value).cast("double")))
        b = F.col("_b").cast("int")
        bounds = F.array(*[F.lit(u) for u in distinct])
        counts = F.array(F.lit(0), *[F.lit(c) for c in at_or_below])
        on_cut = (b >= 1) & (F.element_at(bounds, F.greatest(b, F.lit(1))) == F.col(value))
        below = F.when(on_cut, F.element_at(counts, b)).otherwise(F.element_at(counts, b + 1))
        estimate = (F.lit(1) + F.round(below * F.lit(n_numbers / probes))).cast("long")
    rank = (
        F.when(F.col(value).isNull(), F.lit(1 + n_numbers + n_nan))
        .when(F.isnan(value), F.lit(1 + n_numbers))
        .otherwise(estimate)
        .cast("long")
    )
    return df.withColumn(name, rank).drop("_v", "_b")
