"""Periods of unbroken daily inflow or outflow per entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.plans.daily import FLOW_DAILY_DEDUP_SQL

BURST_COLUMNS = ("netuid", "first_day", "last_day", "direction", "n_days", "total_flow_tao", "peak_flow_tao")


def flow_bursts(flow_daily: DataFrame) -> DataFrame:
    """Longest runs of consecutive calendar days with net flow in one direction, single days included.

    Takes one row per entity and day. A day without a row, or with a NULL or zero net flow, ends a burst. Days
    of one run share the difference between their date and their place among the days of their direction.
    """
    net = F.col("net_flow_tao")
    days = flow_daily.where(net != 0).withColumn("direction", F.when(net > 0, F.lit("in")).otherwise(F.lit("out")))
    place = F.row_number().over(Window.partitionBy("netuid", "direction").orderBy("flow_date"))
    runs = days.withColumn("_run", F.date_sub("flow_date", place)).groupBy("netuid", "direction", "_run").agg(
        F.min("flow_date").alias("first_day"),
        F.max("flow_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.sum(net).alias("total_flow_tao"),
        F.max_by(net, F.abs(net)).alias("peak_flow_tao"),
    )
    return runs.select(*BURST_COLUMNS)


# --- Independent SQL check (DuckDB) ----------------------------------------------
# A burst starts where the day before has another direction, and ends before the next start.

FLOW_BURSTS_SQL = f"""
WITH d AS MATERIALIZED (SELECT netuid, flow_date, net_flow_tao, sign(net_flow_tao) AS s FROM ({FLOW_DAILY_DEDUP_SQL}) WHERE net_flow_tao <> 0),
starts AS (SELECT d.netuid, d.flow_date, d.s FROM d WHERE NOT EXISTS (
  SELECT 1 FROM d p WHERE p.netuid = d.netuid AND p.flow_date = d.flow_date - 1 AND p.s = d.s)),
owned AS (SELECT d.*, (SELECT max(b.flow_date) FROM starts b WHERE b.netuid = d.netuid AND b.flow_date <= d.flow_date) AS first_day FROM d)
SELECT netuid, first_day, max(flow_date) AS last_day, CASE WHEN any_value(s) > 0 THEN 'in' ELSE 'out' END AS direction,
  CAST(count(*) AS INTEGER) AS n_days, sum(net_flow_tao) AS total_flow_tao, any_value(s) * max(abs(net_flow_tao)) AS peak_flow_tao
FROM owned GROUP BY netuid, first_day"""
