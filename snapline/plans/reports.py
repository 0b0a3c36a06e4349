"""Dashboard queries over the gold tables: headline numbers, screener, flow
movers, emission trend and the per-entity page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_DASHBOARD, DashboardParams
from snapline.functions.text import display_label, series_label
from snapline.operators.ranking import with_positions
from snapline.plans.daily import SUBNET_DAILY_SQL
from snapline.plans.latest import SUBNET_LATEST_SQL

SCREENER_COLUMNS = (
    "position", "netuid", "subnet", "alpha_price_tao", "price_7d_pct", "price_30d_pct",
    "emission_share", "net_flow_tao", "flow_zscore", "absorption_ratio", "root_prop",
    "tao_reserve", "dereg_risk_rank",
)
HISTORY_COLUMNS = (
    "as_of_date", "alpha_price_tao", "net_flow_tao", "flow_zscore", "absorption_ratio",
    "emission_share", "root_prop", "tao_reserve", "fear_greed",
)


def market_kpis(latest: DataFrame) -> DataFrame:
    """One row: entity count, combined market cap, total net flow, entities absorbing emission."""
    return latest.agg(
        F.count(F.lit(1)).alias("subnets"),
        F.sum("market_cap_tao").alias("total_mcap_tao"),
        F.sum("net_flow_tao").alias("net_flow_today"),
        F.count_if(F.col("absorption_ratio") > 1).cast("long").alias("absorbing"),
    )


def market_kpis_history(fact: DataFrame) -> DataFrame:
    """The headline numbers for every date of the fact."""
    return fact.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("subnets"),
        F.sum("market_cap_tao").alias("total_mcap_tao"),
        F.sum("net_flow_tao").alias("net_flow"),
        F.count_if(F.col("absorption_ratio") > 1).cast("long").alias("absorbing"),
    )


def screener(latest: DataFrame) -> DataFrame:
    """Label and ten metrics per entity, by emission share descending (NULLs last)."""
    rows = latest.select(
        "netuid",
        display_label(F.col("netuid"), F.col("subnet_name")).alias("subnet"),
        *[c for c in SCREENER_COLUMNS if c not in ("position", "netuid", "subnet")],
    )
    order = [F.col("emission_share").desc_nulls_last(), F.col("netuid").asc()]
    return with_positions(rows, order, "position").select(*SCREENER_COLUMNS)


def market_concentration(fact: DataFrame) -> DataFrame:
    """Per day: how concentrated market value is and how broad flows are.

    (as_of_date, subnets, mcap_hhi, share_hhi, n_inflow, n_outflow).
    ``mcap_hhi`` is the Herfindahl index of market-cap shares (sum of squared
    shares, 1/n when equal, 1 when one entity holds everything), written as
    ``sum(cap^2) / sum(cap)^2`` so it is one partial aggregate with no per-day
    sort; ``share_hhi`` is the same over emission shares. NULL values are
    skipped; an index is NULL when its total is 0 or NULL.
    """
    cap, share = F.col("market_cap_tao"), F.col("emission_share")
    return fact.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("subnets"),
        F.try_divide(F.sum(cap * cap), F.pow(F.sum(cap), 2)).alias("mcap_hhi"),
        F.try_divide(F.sum(share * share), F.pow(F.sum(share), 2)).alias("share_hhi"),
        F.count_if(F.col("net_flow_tao") > 0).cast("long").alias("n_inflow"),
        F.count_if(F.col("net_flow_tao") < 0).cast("long").alias("n_outflow"),
    )


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based position (a distributed top-k; k rows move)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def flow_movers(latest: DataFrame, params: DashboardParams = DEFAULT_DASHBOARD) -> DataFrame:
    """The largest flow anomalies with |z| at or above the threshold."""
    rows = latest.where(F.abs("flow_zscore") >= F.lit(params.movers_min_abs_z)).select(
        "netuid",
        display_label(F.col("netuid"), F.col("subnet_name")).alias("subnet"),
        "flow_zscore",
        "net_flow_tao",
    )
    order = [F.abs("flow_zscore").desc(), F.col("netuid").asc()]
    return top_k(rows, order, params.movers_limit).select(
        "position", "netuid", "subnet", "flow_zscore", "net_flow_tao"
    )


def emission_trend(
    fact: DataFrame,
    latest: DataFrame,
    today: dt.date,
    params: DashboardParams = DEFAULT_DASHBOARD,
) -> DataFrame:
    """Share history over the trailing window of the entities with the largest share today."""
    order = [F.col("emission_share").desc_nulls_last(), F.col("netuid").asc()]
    top = latest.select("netuid", "emission_share").orderBy(*order).limit(params.trend_entities)
    since = today - dt.timedelta(days=params.trend_days)
    # ``top`` holds at most trend_entities rows: a proven bound, so it is broadcast.
    recent = fact.where(F.col("as_of_date") >= F.lit(since)).join(
        F.broadcast(top.select("netuid")), "netuid", "left_semi"
    )
    return recent.select(
        "as_of_date",
        "netuid",
        series_label(F.col("netuid"), F.col("subnet_name")).alias("subnet"),
        "emission_share",
    )


def entity_latest(latest: DataFrame, netuid: int) -> DataFrame:
    """All columns of one entity's latest row (no row when it does not exist)."""
    return latest.where(F.col("netuid") == F.lit(int(netuid)))


def entity_history(fact: DataFrame, netuid: int) -> DataFrame:
    """One entity's date and eight metrics over its whole history, in date order."""
    return (
        fact.where(F.col("netuid") == F.lit(int(netuid)))
        .select(*HISTORY_COLUMNS)
        .orderBy("as_of_date")
    )


def stale_entities(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Entities whose latest row is older than the newest date of the fact.

    They still count, rank and alert as active in the latest table.
    """
    max_date = fact.agg(F.max("as_of_date")).first()[0]
    if max_date is None:
        return latest.where(F.lit(False)).select(
            "netuid", F.col("as_of_date").alias("last_date"),
            F.lit(0).alias("days_behind"), "dereg_risk_rank",
        )
    return latest.where(F.col("as_of_date") < F.lit(max_date)).select(
        "netuid",
        F.col("as_of_date").alias("last_date"),
        F.datediff(F.lit(max_date), F.col("as_of_date")).alias("days_behind"),
        "dereg_risk_rank",
    )


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Histories over the whole fact, written independently over the envelope tables.

MARKET_KPIS_HISTORY_SQL = f"""
SELECT as_of_date, CAST(count(*) AS BIGINT) AS subnets, sum(market_cap_tao) AS total_mcap_tao,
  sum(net_flow_tao) AS net_flow,
  CAST(sum(CASE WHEN absorption_ratio > 1 THEN 1 ELSE 0 END) AS BIGINT) AS absorbing
FROM ({SUBNET_DAILY_SQL}) GROUP BY as_of_date"""

STALE_ENTITIES_SQL = f"""
WITH d AS ({SUBNET_DAILY_SQL}), l AS ({SUBNET_LATEST_SQL}),
m AS (SELECT max(as_of_date) AS max_date FROM d)
SELECT l.netuid, l.as_of_date AS last_date, CAST(m.max_date - l.as_of_date AS INTEGER) AS days_behind,
  l.dereg_risk_rank
FROM l, m WHERE l.as_of_date < m.max_date"""

MARKET_CONCENTRATION_SQL = f"""
SELECT as_of_date, CAST(count(*) AS BIGINT) AS subnets,
  sum(market_cap_tao * market_cap_tao) / nullif(sum(market_cap_tao) * sum(market_cap_tao), 0)
    AS mcap_hhi,
  sum(emission_share * emission_share) / nullif(sum(emission_share) * sum(emission_share), 0)
    AS share_hhi,
  CAST(sum(CASE WHEN net_flow_tao > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_inflow,
  CAST(sum(CASE WHEN net_flow_tao < 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_outflow
FROM ({SUBNET_DAILY_SQL}) GROUP BY as_of_date"""
