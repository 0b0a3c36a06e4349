"""Deregistration-risk ranks beyond the latest-price proxy.

* An approximate cross-entity price rank for very many entities, computed from
  a quantile sketch instead of a global sort.
* A rank by an exponentially weighted moving average of each entity's price,
  which smooths out one-day price spikes that move the latest-price proxy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.operators.latest import greatest_per_key
from snapline.operators.ranking import approx_rank_ascending, rank_ascending

EMA_SPAN = 30


def approx_price_rank(latest: DataFrame, probes: int = 1000) -> DataFrame:
    """(netuid, alpha_price_tao, approx_rank) for every latest row."""
    return approx_rank_ascending(
        latest.select("netuid", "alpha_price_tao"), "alpha_price_tao", "approx_rank", probes
    )


def ema_price(fact: DataFrame, span: int = EMA_SPAN, epoch_rows: int | None = None) -> DataFrame:
    """Exponentially weighted mean price per entity and day (weights decay by row).

    With ``a = 1 - 2 / (span + 1)``, the mean on row t weighs the price of row
    i <= t by ``a ** (t - i)``; NULL prices are skipped.

    Computed with running sums in the JVM. Rows are cut into epochs of
    ``epoch_rows`` rows per entity, chosen so weights inside an epoch stay
    within double range. Row t sums its epoch's rows up to t (weights relative to the epoch
    start) plus the mean and weight carried over from all earlier epochs.
    """
    decay = 1.0 - 2.0 / (span + 1)
    if epoch_rows is None:
        epoch_rows = max(1, int(300 / -math.log(decay)))
    w = Window.partitionBy("netuid").orderBy("as_of_date")
    k = F.row_number().over(w) - F.lit(1)
    rows = fact.select(
        "netuid", "as_of_date", "alpha_price_tao",
        F.floor(k / F.lit(epoch_rows)).alias("_epoch"),
        (k % F.lit(epoch_rows)).alias("_j"),
    )
    priced = F.col("alpha_price_tao").isNotNull()
    # Weights relative to the epoch start (running part) and to the epoch end (carried part).
    w_run = F.when(priced, F.pow(F.lit(decay), -F.col("_j")))
    w_carry = F.when(priced, F.pow(F.lit(decay), F.lit(epoch_rows) - F.col("_j")))
    epochs = rows.groupBy("netuid", "_epoch").agg(
        F.sum(w_carry * F.col("alpha_price_tao")).alias("_cn"), F.sum(w_carry).alias("_cd")
    )
    # One short array per entity: an epoch covers thousands of its days.
    carry = epochs.groupBy("netuid").agg(
        F.sort_array(F.collect_list(F.struct("_epoch", "_cn", "_cd"))).alias("_epochs")
    ).select("netuid", F.inline(_carried("_epochs", decay**epoch_rows)))
    upto = Window.partitionBy("netuid", "_epoch").orderBy("_j").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = rows.select(
        "netuid", "as_of_date", "alpha_price_tao", "_epoch",
        F.sum(w_run * F.col("alpha_price_tao")).over(upto).alias("_rn"),
        F.sum(w_run).over(upto).alias("_rd"),
    )
    joined = running.join(carry, ["netuid", "_epoch"], "left")
    numerator = F.coalesce("_rn", F.lit(0.0)) + F.coalesce(F.col("_mean") * F.col("_weight"), F.lit(0.0))
    denominator = F.coalesce("_rd", F.lit(0.0)) + F.coalesce("_weight", F.lit(0.0))
    return joined.select(
        "netuid", "as_of_date", "alpha_price_tao",
        F.try_divide(numerator, F.when(denominator > 0, denominator)).alias("ema_price_tao"),
    )


def _carried(epochs: str, fade: float) -> Column:
    """(_epoch, _mean, _weight) that each epoch inherits from all epochs before it.

    Weights fade by ``fade`` per epoch but never to zero, so after any number of epochs
    without a price the mean is still there.
    """
    state = "struct<done: array<struct<_epoch: bigint, _mean: double, _weight: double>>, mean: double, weight: double>"
    start = F.struct(F.array().alias("done"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("weight")).cast(state)

    def step(held: Column, epoch: Column) -> Column:
        old = F.when(held["weight"] > 0, F.greatest(held["weight"] * F.lit(fade), F.lit(1e-200))).otherwise(F.lit(0.0))
        weight = old + F.coalesce(epoch["_cd"], F.lit(0.0))
        total = held["mean"] * old + F.coalesce(epoch["_cn"], F.lit(0.0))
        mean = F.when(weight > 0, total / weight).otherwise(F.lit(0.0))
        row = F.struct((epoch["_epoch"] + F.lit(1)).alias("_epoch"), mean.alias("_mean"), weight.alias("_weight"))
        return F.struct(F.array_append(held["done"], row).alias("done"), mean.alias("mean"), weight.alias("weight")).cast(state)

    return F.aggregate(epochs, start, step, lambda held: held["done"])


def ema_dereg_rank(fact: DataFrame, latest: DataFrame, span: int = EMA_SPAN) -> DataFrame:
    """Latest EMA price per entity, ranked ascending (lowest = most at risk, NULLs last),
    beside the latest-price rank it is meant to replace."""
    ema = greatest_per_key(
        ema_price(fact, span), keys=["netuid"], order=["as_of_date"],
        columns=["as_of_date", "alpha_price_tao", "ema_price_tao"],
    )
    ranked = rank_ascending(ema, "ema_price_tao", "ema_risk_rank")
    return ranked.join(
        latest.select("netuid", F.col("dereg_risk_rank").alias("price_risk_rank")), "netuid"
    ).select(
        "netuid", "as_of_date", "alpha_price_tao", "ema_price_tao", "ema_risk_rank",
        "price_risk_rank",
    )
