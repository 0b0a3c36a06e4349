"""The daily fact: one row per entity and day that has a pool snapshot.

Inputs are the three staged tables. Each is first reduced to one row per join
key (map-side where possible), then the reduced tables are joined and the
per-entity time-series metrics are computed over one window sort.

Columns, in order: key (netuid, as_of_date), metadata (subnet_name,
owner_coldkey, emission_share, emission_enabled), pool values
(alpha_price_tao, root_prop, fear_greed, tao_reserve, alpha_reserve,
market_cap_tao, volume_tao), flow sums (net_flow_tao, inflow_tao,
outflow_tao) and metrics (price_7d_pct, price_30d_pct, flow_zscore,
absorption_ratio, emission_share_7d_delta).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.config import DEFAULT_METRICS, MetricParams
from snapline.operators.latest import greatest_per_key
from snapline.operators.timeseries import (
    absorption_ratio,
    entity_window,
    lag_delta,
    lag_return,
    trailing_zscore,
)
from snapline.plans.staging import (
    POOL_COLUMNS,
    STAGE_POOL_SNAPSHOTS_SQL,
    STAGE_SUBNETS_SQL,
    STAGE_TAO_FLOW_SQL,
    SUBNET_COLUMNS,
)

META_COLUMNS = ("subnet_name", "owner_coldkey", "emission_share", "emission_enabled")
POOL_VALUE_COLUMNS = (
    "alpha_price_tao", "root_prop", "fear_greed", "tao_reserve", "alpha_reserve",
    "market_cap_tao", "volume_tao",
)
FLOW_SUM_COLUMNS = ("net_flow_tao", "inflow_tao", "outflow_tao")
METRIC_COLUMNS = (
    "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio", "emission_share_7d_delta",
)
FACT_COLUMNS = (
    "netuid", "as_of_date", *META_COLUMNS, *POOL_VALUE_COLUMNS, *FLOW_SUM_COLUMNS, *METRIC_COLUMNS,
)
FACT_KEY = ("netuid", "as_of_date")


def pool_last_snapshot_per_day(pools: DataFrame) -> DataFrame:
    """The last staged snapshot of each entity and day, whole row kept.

    Latest ``snapshot_at`` wins, then latest ``fetched_at``, then the larger
    remaining values in column order (NULL lowest). A later snapshot with NULL
    fields still wins: fields are never mixed across snapshots.
    """
    values = [c for c in POOL_COLUMNS if c != "netuid"]
    return greatest_per_key(
        pools,
        keys=["netuid", F.to_date("snapshot_at")],
        key_names=["netuid", "snapshot_date"],
        order=["snapshot_at", "fetched_at"],
        columns=values,
    )


def flow_daily_sums(flows: DataFrame) -> DataFrame:
    """Net, in and out flow summed per entity and event day, every landing counted.

    Sums skip NULLs; a day whose values are all NULL sums to NULL.
    """
    return flows.groupBy("netuid", F.to_date("flow_at").alias("flow_date")).agg(
        *[F.sum(c).alias(c) for c in FLOW_SUM_COLUMNS]
    )


def flow_daily_dedup(flows: DataFrame) -> DataFrame:
    """Daily flow sums counting a record landed by several fetches once.

    Staged rows equal in (netuid, flow_at, net, in, out) collapse to one,
    whatever their fetch time; ``n_records`` counts the distinct records summed.
    """
    distinct = flows.select("netuid", "flow_at", *FLOW_SUM_COLUMNS).dropDuplicates()
    return distinct.groupBy("netuid", F.to_date("flow_at").alias("flow_date")).agg(
        *[F.sum(c).alias(c) for c in FLOW_SUM_COLUMNS], F.count(F.lit(1)).alias("n_records")
    )


def latest_metadata(subnets: DataFrame) -> DataFrame:
    """Each entity's most recently fetched metadata row (ties: larger values in column order)."""
    values = [c for c in SUBNET_COLUMNS if c != "netuid"]
    return greatest_per_key(subnets, keys=["netuid"], order=["fetched_at"], columns=values)


def join_daily(pool_daily: DataFrame, flow_daily: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach each day's flows and the entity's metadata to its daily snapshot.

    Flow days without a snapshot vanish; a snapshot without flows gets NULL sums.
    """
    pools = pool_daily.select(
        "netuid", F.col("snapshot_date").alias("as_of_date"), *POOL_VALUE_COLUMNS
    )
    flows = flow_daily.select(
        "netuid", F.col("flow_date").alias("as_of_date"), *FLOW_SUM_COLUMNS
    )
    meta = metadata.select("netuid", *META_COLUMNS)
    return pools.join(flows, ["netuid", "as_of_date"], "left").join(meta, ["netuid"], "left")


def add_metrics(rows: DataFrame, params: MetricParams = DEFAULT_METRICS) -> DataFrame:
    """Returns, flow z-score, absorption and share delta over each entity's rows in date order."""
    w = entity_window("netuid", "as_of_date")
    return rows.select(
        *[c for c in FACT_COLUMNS if c not in METRIC_COLUMNS],
        lag_return("alpha_price_tao", params.short_return_lag, w).alias("price_7d_pct"),
        lag_return("alpha_price_tao", params.long_return_lag, w).alias("price_30d_pct"),
        trailing_zscore("net_flow_tao", params.zscore_window_rows, w).alias("flow_zscore"),
        absorption_ratio("net_flow_tao", "alpha_price_tao", params.alpha_emission_per_day).alias(
            "absorption_ratio"
        ),
        lag_delta("emission_share", params.share_delta_lag, w).alias("emission_share_7d_delta"),
    )


def build_fact(
    pools: DataFrame,
    flows: DataFrame,
    subnets: DataFrame,
    params: MetricParams = DEFAULT_METRICS,
) -> DataFrame:
    """The daily fact from the three staged tables (unordered; see :func:`sorted_fact`)."""
    joined = join_daily(
        pool_last_snapshot_per_day(pools), flow_daily_sums(flows), latest_metadata(subnets)
    )
    return add_metrics(joined, params).select(*FACT_COLUMNS)


def sorted_fact(fact: DataFrame) -> DataFrame:
    """Order the fact by date, then entity, so written files carry tight date ranges."""
    return fact.orderBy("as_of_date", "netuid")


# --- Independent SQL check (DuckDB) ----------------------------------------------
# The fact written independently as DuckDB SQL over the envelope tables;
# tests compare the Spark plans with it.

POOL_LAST_SNAPSHOT_PER_DAY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT netuid, CAST(snapshot_at AS DATE) AS snapshot_date, snapshot_at, block_number,
    alpha_price_tao, root_prop, fear_greed, tao_reserve, alpha_reserve, alpha_outstanding,
    market_cap_tao, volume_tao, fetched_at,
    row_number() OVER (PARTITION BY netuid, CAST(snapshot_at AS DATE)
      ORDER BY snapshot_at DESC, fetched_at DESC, block_number DESC NULLS LAST,
        alpha_price_tao DESC NULLS LAST, root_prop DESC NULLS LAST, fear_greed DESC NULLS LAST,
        tao_reserve DESC NULLS LAST, alpha_reserve DESC NULLS LAST,
        alpha_outstanding DESC NULLS LAST, market_cap_tao DESC NULLS LAST,
        volume_tao DESC NULLS LAST) AS rn
  FROM ({STAGE_POOL_SNAPSHOTS_SQL})) WHERE rn = 1"""

FLOW_DAILY_SUMS_SQL = f"""
SELECT netuid, CAST(flow_at AS DATE) AS flow_date, sum(net_flow_tao) AS net_flow_tao,
  sum(inflow_tao) AS inflow_tao, sum(outflow_tao) AS outflow_tao
FROM ({STAGE_TAO_FLOW_SQL}) GROUP BY 1, 2"""

FLOW_DAILY_DEDUP_SQL = f"""
SELECT netuid, CAST(flow_at AS DATE) AS flow_date, sum(net_flow_tao) AS net_flow_tao,
  sum(inflow_tao) AS inflow_tao, sum(outflow_tao) AS outflow_tao, count(*) AS n_records
FROM (SELECT DISTINCT netuid, flow_at, net_flow_tao, inflow_tao, outflow_tao
      FROM ({STAGE_TAO_FLOW_SQL})) GROUP BY 1, 2"""

LATEST_METADATA_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY netuid ORDER BY fetched_at DESC,
    subnet_name DESC NULLS LAST, owner_coldkey DESC NULLS LAST, registered_at DESC NULLS LAST,
    registration_block DESC NULLS LAST, emission_share DESC NULLS LAST,
    emission_enabled DESC NULLS LAST) AS rn
  FROM ({STAGE_SUBNETS_SQL})) WHERE rn = 1"""

SUBNET_DAILY_SQL = f"""
WITH pool_day AS ({POOL_LAST_SNAPSHOT_PER_DAY_SQL}),
flow_day AS ({FLOW_DAILY_SUMS_SQL}),
meta AS ({LATEST_METADATA_SQL}),
base AS (
  SELECT pool_day.netuid, pool_day.snapshot_date AS as_of_date, meta.subnet_name,
    meta.owner_coldkey, meta.emission_share, meta.emission_enabled, pool_day.alpha_price_tao,
    pool_day.root_prop, pool_day.fear_greed, pool_day.tao_reserve, pool_day.alpha_reserve,
    pool_day.market_cap_tao, pool_day.volume_tao, flow_day.net_flow_tao, flow_day.inflow_tao,
    flow_day.outflow_tao,
    row_number() OVER (PARTITION BY pool_day.netuid ORDER BY pool_day.snapshot_date) AS k
  FROM pool_day
  LEFT JOIN flow_day
    ON (flow_day.netuid, flow_day.flow_date) = (pool_day.netuid, pool_day.snapshot_date)
  LEFT JOIN meta ON meta.netuid = pool_day.netuid),
prior_flows AS (
  SELECT cur.netuid, cur.k, avg(prev.net_flow_tao) AS mu, stddev_samp(prev.net_flow_tao) AS sd
  FROM base cur JOIN base prev
    ON prev.netuid = cur.netuid AND prev.k BETWEEN cur.k - 30 AND cur.k - 1
  GROUP BY cur.netuid, cur.k)
SELECT b.* EXCLUDE (k),
  CASE WHEN b7.alpha_price_tao <> 0 THEN b.alpha_price_tao / b7.alpha_price_tao - 1 END
    AS price_7d_pct,
  CASE WHEN b30.alpha_price_tao <> 0 THEN b.alpha_price_tao / b30.alpha_price_tao - 1 END
    AS price_30d_pct,
  CASE WHEN t.sd <> 0 THEN (b.net_flow_tao - t.mu) / t.sd END AS flow_zscore,
  CASE WHEN b.alpha_price_tao <> 0 THEN b.net_flow_tao / (14400.0 * b.alpha_price_tao) END
    AS absorption_ratio,
  b.emission_share - b7.emission_share AS emission_share_7d_delta
FROM base b
LEFT JOIN base b7 ON b7.netuid = b.netuid AND b7.k = b.k - 7
LEFT JOIN base b30 ON b30.netuid = b.netuid AND b30.k = b.k - 30
LEFT JOIN prior_flows t ON t.netuid = b.netuid AND t.k = b.k"""
