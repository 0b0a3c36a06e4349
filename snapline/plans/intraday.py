"""Hourly price bars from the snapshots that the daily fact reduces to one a day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.plans.staging import STAGE_POOL_SNAPSHOTS_SQL


def price_bars(pools: DataFrame) -> DataFrame:
    """Open, high, low and close price per entity and hour with a priced snapshot.

    A snapshot counts once, however often it landed, in the hour of its own time. Of
    several prices at the first or last time of an hour, the larger is taken.
    """
    at, price = F.col("snapshot_at"), F.col("alpha_price_tao")
    into_hour = F.make_dt_interval(mins=F.minute(at), secs=F.expr("extract(SECOND FROM snapshot_at)"))
    priced = pools.where(price.isNotNull()).select("netuid", "snapshot_at", "alpha_price_tao").distinct()
    return priced.groupBy("netuid", (at - into_hour).alias("hour_start")).agg(
        (-F.min(F.struct(at, (-price).alias("p"))).getField("p")).alias("open_price"),
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max(F.struct(at, price.alias("p"))).getField("p").alias("close_price"),
        F.count(F.lit(1)).alias("n_snapshots"),
    )


# Independent SQL check (DuckDB) over the envelope tables.
PRICE_BARS_SQL = f"""
SELECT netuid, date_trunc('hour', snapshot_at) AS hour_start,
  first(price ORDER BY snapshot_at, price DESC) AS open_price, max(price) AS high_price,
  min(price) AS low_price, last(price ORDER BY snapshot_at, price) AS close_price, count(*) AS n_snapshots
FROM (SELECT DISTINCT netuid, snapshot_at, alpha_price_tao AS price
      FROM ({STAGE_POOL_SNAPSHOTS_SQL}) WHERE alpha_price_tao IS NOT NULL)
GROUP BY ALL"""
