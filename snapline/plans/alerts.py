"""Threshold alert rules over the latest table, their text lines and digest.

Rules keep no state: a standing breach fires on every run. Thresholds are
inclusive and a NULL metric never fires; a NaN z-score does fire.

* flow_z     -- |flow z-score| >= 2.5, largest first
* price_drop -- 7-row price return <= -15%, worst first
* dereg_risk -- risk rank <= 5 (ties can add rows), most at risk first

Each hit becomes one line ``**SN<netuid>** (<name>): <details>``; the lines of
the three rules, in rule order, are packed into size-capped messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ALERTS, AlertParams
from snapline.functions.text import (
    GROUPED_INTEGER,
    SIGNED_ONE_DECIMAL,
    SIGNED_PERCENT,
    alert_name,
    fmt,
)
from snapline.operators.digest import pack_lines
from snapline.operators.latest import greatest_per_key
from snapline.operators.quantile import weighted_quantile
from snapline.operators.ranking import with_positions
from snapline.plans.latest import SUBNET_LATEST_SQL
from snapline.plans.staging import STAGE_VALIDATOR_YIELD_SQL

RULES = ("flow_z", "price_drop", "dereg_risk")


def flow_z_hits(latest: DataFrame, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """(position, netuid, subnet_name, flow_zscore, net_flow_tao), by |z| descending."""
    hits = latest.where(F.abs("flow_zscore") >= F.lit(params.flow_z)).select(
        "netuid", "subnet_name", "flow_zscore", "net_flow_tao"
    )
    order = [F.abs("flow_zscore").desc(), F.col("netuid").asc()]
    return with_positions(hits, order, "position").select(
        "position", "netuid", "subnet_name", "flow_zscore", "net_flow_tao"
    )


def price_drop_hits(latest: DataFrame, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """(position, netuid, subnet_name, price_7d_pct), by return ascending."""
    hits = latest.where(F.col("price_7d_pct") <= F.lit(params.price_drop_7d)).select(
        "netuid", "subnet_name", "price_7d_pct"
    )
    order = [F.col("price_7d_pct").asc(), F.col("netuid").asc()]
    return with_positions(hits, order, "position").select(
        "position", "netuid", "subnet_name", "price_7d_pct"
    )


def dereg_risk_hits(latest: DataFrame, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """(position, netuid, subnet_name, dereg_risk_rank), by rank ascending."""
    hits = latest.where(F.col("dereg_risk_rank") <= F.lit(params.dereg_within)).select(
        "netuid", "subnet_name", "dereg_risk_rank"
    )
    order = [F.col("dereg_risk_rank").asc(), F.col("netuid").asc()]
    return with_positions(hits, order, "position").select(
        "position", "netuid", "subnet_name", "dereg_risk_rank"
    )


def _prefix() -> F.Column:
    return F.concat(
        F.lit("**SN"), F.col("netuid").cast("string"), F.lit("** ("),
        alert_name(F.col("subnet_name")), F.lit("): "),
    )


def alert_messages(latest: DataFrame, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """(rule_order, rule, position, netuid, message) for every rule hit, rules in order."""
    flow = flow_z_hits(latest, params).select(
        F.lit(1).alias("rule_order"), F.lit("flow_z").alias("rule"), "position", "netuid",
        F.concat(
            _prefix(), F.lit("flow z-score "), fmt(F.col("flow_zscore"), SIGNED_ONE_DECIMAL),
            F.lit(" ("),
            F.when(F.coalesce(F.col("net_flow_tao"), F.lit(0.0)) >= 0, F.lit("inflow"))
            .otherwise(F.lit("OUTFLOW")),
            F.lit(" "), fmt(F.col("net_flow_tao"), GROUPED_INTEGER), F.lit(" TAO)"),
        ).alias("message"),
    )
    drop = price_drop_hits(latest, params).select(
        F.lit(2).alias("rule_order"), F.lit("price_drop").alias("rule"), "position", "netuid",
        F.concat(
            _prefix(), F.lit("alpha/TAO "), fmt(F.col("price_7d_pct"), SIGNED_PERCENT),
            F.lit(" over 7d"),
        ).alias("message"),
    )
    dereg = dereg_risk_hits(latest, params).select(
        F.lit(3).alias("rule_order"), F.lit("dereg_risk").alias("rule"), "position", "netuid",
        F.concat(
            _prefix(), F.lit("dereg risk rank #"), F.col("dereg_risk_rank").cast("string"),
            F.lit(" (proxy — lowest alpha price)"),
        ).alias("message"),
    )
    return flow.unionByName(drop).unionByName(dereg)


def alert_digest(messages: DataFrame, params: AlertParams = DEFAULT_ALERTS) -> DataFrame:
    """Pack '- <message>' lines, in (rule_order, position) order, into (chunk_no, content)."""
    lines = messages.select(
        "rule_order", "position", F.concat(F.lit("- "), F.col("message")).alias("line")
    )
    return pack_lines(
        lines,
        [F.col("rule_order").asc(), F.col("position").asc()],
        "line",
        cap=params.chunk_chars,
        header=params.header,
    )


def rule_flags(params: AlertParams = DEFAULT_ALERTS, rank: str = "dereg_risk_rank") -> list[Column]:
    """Which rules fire for a row: flow_z_fires, price_drop_fires, dereg_fires."""
    fires = {
        "flow_z_fires": F.abs("flow_zscore") >= F.lit(params.flow_z),
        "price_drop_fires": F.col("price_7d_pct") <= F.lit(params.price_drop_7d),
        "dereg_fires": F.col(rank) <= F.lit(params.dereg_within),
    }
    return [F.coalesce(rule, F.lit(False)).alias(name) for name, rule in fires.items()]


# --- Independent SQL check (DuckDB) ----------------------------------------------
# The rules and their text written independently over the envelope tables.

FLOW_Z_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(flow_zscore) DESC, netuid) AS INTEGER) AS position,
  netuid, subnet_name, flow_zscore, net_flow_tao
FROM ({SUBNET_LATEST_SQL}) WHERE abs(flow_zscore) >= 2.5"""

PRICE_DROP_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY price_7d_pct, netuid) AS INTEGER) AS position,
  netuid, subnet_name, price_7d_pct
FROM ({SUBNET_LATEST_SQL}) WHERE price_7d_pct <= -0.15"""

DEREG_RISK_HITS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY dereg_risk_rank, netuid) AS INTEGER) AS position,
  netuid, subnet_name, dereg_risk_rank
FROM ({SUBNET_LATEST_SQL}) WHERE dereg_risk_rank <= 5"""

_SQL_PREFIX = (
    "'**SN' || netuid || '** (' || CASE WHEN subnet_name IS NULL OR subnet_name = '' "
    "THEN 'unnamed' ELSE subnet_name END || '): '"
)

ALERT_MESSAGES_SQL = f"""
SELECT 1 AS rule_order, 'flow_z' AS rule, position, netuid,
  {_SQL_PREFIX} || 'flow z-score ' || printf('%+.1f', flow_zscore) || ' (' ||
  CASE WHEN coalesce(net_flow_tao, 0) >= 0 THEN 'inflow' ELSE 'OUTFLOW' END || ' ' ||
  format('{{:,.0f}}', net_flow_tao) || ' TAO)' AS message
FROM ({FLOW_Z_HITS_SQL})
UNION ALL
SELECT 2, 'price_drop', position, netuid,
  {_SQL_PREFIX} || 'alpha/TAO ' || format('{{:+.1f}}%', price_7d_pct * 100) || ' over 7d'
FROM ({PRICE_DROP_HITS_SQL})
UNION ALL
SELECT 3, 'dereg_risk', position, netuid,
  {_SQL_PREFIX} || 'dereg risk rank #' || dereg_risk_rank || ' (proxy — lowest alpha price)'
FROM ({DEREG_RISK_HITS_SQL})"""


# Annual validator yield from which an entity with a falling price is a trap.
MIN_TRAP_APY = 0.3


def entity_yields(yields: DataFrame) -> DataFrame:
    """``netuid, apy, n_validators``: the stake-weighted median yield of each entity's validators.

    Takes staged yield records. A validator counts with its latest usable record, however old; records
    without key, yield or positive stake are not used, and records that land twice change nothing.
    """
    usable = yields.where(F.col("hotkey").isNotNull() & F.col("apy").isNotNull() & (F.col("stake_tao") > 0))
    current = greatest_per_key(usable, keys=["netuid", "hotkey"], order=["yield_at", "fetched_at", "apy", "stake_tao"])
    median = weighted_quantile(current, ["netuid"], "apy", "stake_tao")
    return median.join(current.groupBy("netuid").agg(F.count(F.lit(1)).alias("n_validators")), "netuid")


def yield_trap_hits(latest: DataFrame, yields: DataFrame, min_apy: float = MIN_TRAP_APY) -> DataFrame:
    """Entities whose validators yield at least ``min_apy`` while the price fell over seven rows.

    (position, netuid, subnet_name, apy, price_7d_pct, n_validators), highest yield first. A NULL return
    never fires, nor does an entity without usable yields.
    """
    falling = latest.where(F.col("price_7d_pct") < 0).select("netuid", "subnet_name", "price_7d_pct")
    hits = falling.join(entity_yields(yields).where(F.col("apy") >= F.lit(min_apy)), "netuid")
    return with_positions(hits, [F.col("apy").desc(), F.col("netuid").asc()], "position").select(
        "position", "netuid", "subnet_name", "apy", "price_7d_pct", "n_validators"
    )


YIELD_TRAP_SQL = f"""
WITH kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY netuid, hotkey
      ORDER BY yield_at DESC, fetched_at DESC, apy DESC, stake_tao DESC) AS rn
    FROM ({STAGE_VALIDATOR_YIELD_SQL}) WHERE hotkey IS NOT NULL AND apy IS NOT NULL AND stake_tao > 0) WHERE rn = 1),
median AS (
  SELECT a.netuid, min(a.apy) AS apy, (SELECT count(*) FROM kept k WHERE k.netuid = a.netuid) AS n_validators
  FROM kept a
  WHERE 2 * (SELECT sum(b.stake_tao) FROM kept b WHERE b.netuid = a.netuid AND b.apy <= a.apy)
    >= (SELECT sum(b.stake_tao) FROM kept b WHERE b.netuid = a.netuid)
  GROUP BY a.netuid)
SELECT CAST(row_number() OVER (ORDER BY m.apy DESC, l.netuid) AS INTEGER) AS position, l.netuid, l.subnet_name, m.apy,
  l.price_7d_pct, m.n_validators
FROM ({SUBNET_LATEST_SQL}) l JOIN median m ON m.netuid = l.netuid
WHERE m.apy >= 0.3 AND l.price_7d_pct < 0"""
