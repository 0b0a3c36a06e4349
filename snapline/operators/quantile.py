"""Exact weighted quantiles per key, without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are first added up in bins of about this relative width; a key has at most a few thousand of them in practice.
_BINS_PER_DOUBLING = 64
# Weights are added as decimals, so that the halfway point doesn't depend on the order of the rows.
_WEIGHT = "decimal(38,12)"
_HEAVIEST = 1e20


def weighted_quantile(rows: DataFrame, key: Sequence[str], value: str, weight: str, share: float = 0.5) -> DataFrame:
    """Per key the smallest ``value`` such that rows up to it hold at least ``share`` of the key's ``weight``.

    Output: key, ``value``. Values are never NULL or NaN and weights are positive; a weight above 1e20 counts as 1e20. Equal
    values are added up before the shuffle. Bins then tell where the quantile lies, and only
    that bin's values are put in order.
    """
    size = F.floor(F.log2(F.abs(value)) * F.lit(_BINS_PER_DOUBLING))
    # Bins in the order of their values: negative ones mirrored, zero between them.
    side = F.signum(value).cast("int")
    place = F.when(F.col(value) == 0, F.lit(0)).otherwise(size * side).cast("long")
    summed = rows.groupBy(*key, value).agg(F.sum(F.least(F.col(weight), F.lit(_HEAVIEST)).cast(_WEIGHT)).alias("_weight"))
    summed = summed.select(*key, value, "_weight", side.alias("_side"), place.alias("_place"))
    bins = summed.groupBy(*key, "_side", "_place").agg(F.sum("_weight").alias("_bin"))
    all_of_key = Window.partitionBy(*key)
    up_to = all_of_key.orderBy("_side", "_place")
    reached = bins.select(
        *key, "_side", "_place",
        (F.sum("_bin").over(all_of_key) * F.lit(share).cast("decimal(6,5)")).alias("_wanted"),
        F.sum("_bin").over(up_to).alias("_end"), "_bin",
    ).where(F.col("_end") >= F.col("_wanted"))
    first = reached.groupBy(*key).agg(F.min(F.struct("_side", "_place", (F.col("_end") - F.col("_bin")).alias("_before"), "_wanted")).alias("b"))
    inside = summed.join(first.select(*key, "b.*"), [*key, "_side", "_place"])
    running = F.sum("_weight").over(Window.partitionBy(*key).orderBy(value)) + F.col("_before")
    return inside.withColumn("_running", running).where(F.col("_running") >= F.col("_wanted")).groupBy(*key).agg(F.min(value).alias(value))
