"""What staking with a validator earned: its yield together with the entity's price change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.plans.daily import POOL_LAST_SNAPSHOT_PER_DAY_SQL
from snapline.plans.staging import STAGE_VALIDATOR_YIELD_SQL

DELEGATION_COLUMNS = ("netuid", "hotkey", "month", "mean_apy", "price_return", "total_return")


def monthly_prices(daily_pools: DataFrame) -> DataFrame:
    """Last known price of each entity and calendar month, with its return since the last one of the month before.

    ``days`` lie between the two prices. A month without prices breaks the chain: the next one has no return.
    """
    price = F.col("alpha_price_tao")
    closes = (
        daily_pools.where(price.isNotNull())
        .groupBy("netuid", F.trunc("snapshot_date", "month").alias("month"))
        .agg(F.max(F.struct("snapshot_date", price.alias("price"))).alias("close"))
    )
    months = Window.partitionBy("netuid").orderBy("month")
    follows = F.add_months(F.lag("month").over(months), 1) == F.col("month")
    before = F.when(follows, F.lag("close").over(months))
    return closes.withColumn("before", before).select(
        "netuid",
        "month",
        (F.try_divide("close.price", "before.price") - 1).alias("price_return"),
        F.datediff("close.snapshot_date", "before.snapshot_date").alias("days"),
    )


def delegation_returns(yields: DataFrame, daily_pools: DataFrame) -> DataFrame:
    """Mean yield, price return and their compound per entity, validator and calendar month.

    Yield records that landed repeatedly count once. The yearly yield is earned for the days between the two
    prices. Without a price return, or with a yield below -100 %, there is no total.
    """
    month = F.trunc("yield_at", "month").alias("month")
    records = yields.where("hotkey IS NOT NULL AND apy IS NOT NULL").select("netuid", "hotkey", "yield_at", "apy", "stake_tao")
    means = records.distinct().groupBy("netuid", "hotkey", month).agg(F.avg("apy").alias("mean_apy"))
    grown = F.when(F.col("mean_apy") >= -1, F.pow(1 + F.col("mean_apy"), F.col("days") / 365))
    joined = means.join(monthly_prices(daily_pools), ["netuid", "month"], "left")
    return joined.withColumn("total_return", (1 + F.col("price_return")) * grown - 1).select(*DELEGATION_COLUMNS)


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Looks up the last price on or before the end of each month instead of chaining months.

DELEGATION_RETURNS_SQL = f"""
WITH p AS MATERIALIZED (SELECT netuid, snapshot_date AS d, alpha_price_tao AS price
  FROM ({POOL_LAST_SNAPSHOT_PER_DAY_SQL}) WHERE alpha_price_tao IS NOT NULL),
y AS (SELECT netuid, hotkey, CAST(date_trunc('month', yield_at) AS DATE) AS month, avg(apy) AS mean_apy
  FROM (SELECT DISTINCT netuid, hotkey, yield_at, apy, stake_tao FROM ({STAGE_VALIDATOR_YIELD_SQL})
    WHERE hotkey IS NOT NULL AND apy IS NOT NULL) GROUP BY ALL),
m AS (SELECT DISTINCT netuid, month FROM y),
ends AS (SELECT m.netuid, m.month,
  max(p.d) FILTER (p.d >= m.month) AS d1, max(p.d) FILTER (p.d < m.month) AS d0
  FROM m JOIN p ON p.netuid = m.netuid AND p.d >= m.month - INTERVAL 1 MONTH AND p.d < m.month + INTERVAL 1 MONTH GROUP BY ALL),
r AS (SELECT e.netuid, e.month, e.d1 - e.d0 AS days, a.price / nullif(b.price, 0) - 1 AS price_return
  FROM ends e JOIN p a ON a.netuid = e.netuid AND a.d = e.d1 JOIN p b ON b.netuid = e.netuid AND b.d = e.d0)
SELECT y.netuid, y.hotkey, y.month, mean_apy, price_return,
  CASE WHEN mean_apy >= -1 THEN (1 + price_return) * pow(1 + mean_apy, days / 365.0) - 1 END AS total_return
FROM y LEFT JOIN r ON r.netuid = y.netuid AND r.month = y.month"""
