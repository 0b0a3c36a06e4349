"""Opt-in corrections of the daily fact, and daily cross-entity ranks.

The published fact keeps three simplifications: lags count observed rows, the
newest metadata is attached to every historical day, and a flow record landed
twice is summed twice. The functions here compute the corrected variants side
by side with it: calendar-day lags, metadata as known on each day, and
deduplicated flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ALERTS, DEFAULT_METRICS, AlertParams, MetricParams
from snapline.operators.latest import greatest_per_key
from snapline.operators.ranking import rank_ascending
from snapline.operators.timeseries import absorption_ratio, lag_delta, trailing_zscore_days
from snapline.plans.alerts import rule_flags
from snapline.plans.daily import (
    FLOW_DAILY_DEDUP_SQL,
    FLOW_SUM_COLUMNS,
    META_COLUMNS,
    SUBNET_DAILY_SQL,
)
from snapline.plans.staging import STAGE_SUBNETS_SQL, SUBNET_COLUMNS


def _day_number(day: str = "as_of_date") -> Column:
    return F.unix_date(F.col(day))


def value_days_back(value: str, days: int, key: str = "netuid", day: str = "as_of_date") -> Column:
    """``value`` of the same entity's row dated exactly ``days`` calendar days earlier."""
    w = Window.partitionBy(key).orderBy(_day_number(day)).rangeBetween(-days, -days)
    return F.first(value).over(w)


def calendar_returns(fact: DataFrame) -> DataFrame:
    """Price returns against the rows dated exactly 7 and 30 calendar days earlier."""
    price = F.col("alpha_price_tao")
    return fact.select(
        "netuid",
        "as_of_date",
        "alpha_price_tao",
        (F.try_divide(price, value_days_back("alpha_price_tao", 7)) - F.lit(1.0)).alias(
            "price_7d_cal_pct"
        ),
        (F.try_divide(price, value_days_back("alpha_price_tao", 30)) - F.lit(1.0)).alias(
            "price_30d_cal_pct"
        ),
    )


def metadata_as_of(days: DataFrame, subnets: DataFrame) -> DataFrame:
    """Metadata columns as known on each (netuid, as_of_date) of ``days``.

    For each day, the entity's staged metadata row with the latest fetch time
    whose date is on or before that day (ties as in the latest-metadata rule);
    NULLs before the first fetch. An as-of join written as a union of the
    day rows and one metadata row per entity and fetch date, carried forward
    along each entity's timeline.
    """
    values = [c for c in SUBNET_COLUMNS if c != "netuid"]
    per_fetch_day = greatest_per_key(
        subnets,
        keys=["netuid", F.to_date("fetched_at")],
        key_names=["netuid", "as_of_date"],
        order=["fetched_at"],
        columns=values,
    )
    meta = per_fetch_day.select(
        "netuid", "as_of_date", F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in META_COLUMNS]).alias("_meta"),
    )
    timeline = days.select(
        "netuid", "as_of_date", F.lit(1).alias("_kind"), F.lit(None).cast(meta.schema["_meta"].dataType).alias("_meta")
    ).unionByName(meta)
    upto = Window.partitionBy("netuid").orderBy("as_of_date", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = timeline.select(
        "netuid", "as_of_date", "_kind", F.last("_meta", ignorenulls=True).over(upto).alias("_meta")
    ).where(F.col("_kind") == 1)
    return known.select("netuid", "as_of_date", *[F.col("_meta").getField(c).alias(c) for c in META_COLUMNS])


POINT_IN_TIME_COLUMNS = (
    "netuid", "as_of_date", "subnet_name", "owner_coldkey", "emission_share", "emission_enabled",
    "alpha_price_tao", "net_flow_tao", "price_7d_pct", "price_30d_pct", "flow_zscore",
    "absorption_ratio", "emission_share_7d_delta",
)


def point_in_time_fact(
    fact: DataFrame, subnets: DataFrame, params: MetricParams = DEFAULT_METRICS
) -> DataFrame:
    """The fact with metadata as known each day, so share deltas and trends move."""
    base = fact.drop(*META_COLUMNS, "emission_share_7d_delta")
    known = metadata_as_of(fact.select("netuid", "as_of_date"), subnets)
    joined = base.join(known, ["netuid", "as_of_date"], "left")
    w = Window.partitionBy("netuid").orderBy("as_of_date")
    return joined.select(
        *[c for c in POINT_IN_TIME_COLUMNS if c != "emission_share_7d_delta"],
        lag_delta("emission_share", params.share_delta_lag, w).alias("emission_share_7d_delta"),
    )


CORRECTED_COLUMNS = (
    "netuid", "as_of_date", "subnet_name", "emission_share", "alpha_price_tao", "net_flow_tao",
    "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio", "emission_share_7d_delta",
)


def corrected_fact(
    fact: DataFrame,
    flow_dedup: DataFrame,
    subnets: DataFrame,
    params: MetricParams = DEFAULT_METRICS,
) -> DataFrame:
    """The fact with all three corrections: deduplicated flows, metadata as known
    each day, and calendar-day windows for returns, z-score and share delta."""
    days = fact.select("netuid", "as_of_date", "alpha_price_tao")
    flows = flow_dedup.select(
        "netuid", F.col("flow_date").alias("as_of_date"), "net_flow_tao"
    )
    known = metadata_as_of(days.select("netuid", "as_of_date"), subnets).select(
        "netuid", "as_of_date", "subnet_name", "emission_share"
    )
    rows = days.join(flows, ["netuid", "as_of_date"], "left").join(
        known, ["netuid", "as_of_date"], "left"
    )
    price = F.col("alpha_price_tao")
    return rows.select(
        "netuid", "as_of_date", "subnet_name", "emission_share", "alpha_price_tao", "net_flow_tao",
        (F.try_divide(price, value_days_back("alpha_price_tao", params.short_return_lag)) - F.lit(1.0))
        .alias("price_7d_pct"),
        (F.try_divide(price, value_days_back("alpha_price_tao", params.long_return_lag)) - F.lit(1.0))
        .alias("price_30d_pct"),
        trailing_zscore_days("net_flow_tao", params.zscore_window_rows, "netuid", "as_of_date")
        .alias("flow_zscore"),
        absorption_ratio("net_flow_tao", "alpha_price_tao", params.alpha_emission_per_day)
        .alias("absorption_ratio"),
        (F.col("emission_share") - value_days_back("emission_share", params.share_delta_lag))
        .alias("emission_share_7d_delta"),
    )


def daily_risk_rank(fact: DataFrame) -> DataFrame:
    """Rank by lowest price among all entities reporting on each day (NULLs last)."""
    ranked = rank_ascending(
        fact.select("as_of_date", "netuid", "alpha_price_tao"),
        "alpha_price_tao",
        name="risk_rank",
        group=["as_of_date"],
        count_name="n_entities",
    )
    return ranked.select("as_of_date", "netuid", "alpha_price_tao", "risk_rank", "n_entities")


def daily_rule_flags(
    fact: DataFrame, params: AlertParams = DEFAULT_ALERTS
) -> DataFrame:
    """Per fact row, which of the three rules fires that day (NULL metrics never fire)."""
    rows = fact.select("as_of_date", "netuid", "alpha_price_tao", "flow_zscore", "price_7d_pct")
    ranked = rank_ascending(rows, "alpha_price_tao", name="risk_rank", group=["as_of_date"])
    return ranked.select("as_of_date", "netuid", *rule_flags(params, rank="risk_rank"))


def alert_onsets(
    fact: DataFrame, params: AlertParams = DEFAULT_ALERTS
) -> DataFrame:
    """(as_of_date, netuid, rule) where a rule fires on an entity's row but did not
    fire on its previous row, so a standing breach is reported once, when it starts."""
    flags = daily_rule_flags(fact, params)
    w = Window.partitionBy("netuid").orderBy("as_of_date")
    rules = (("flow_z", "flow_z_fires"), ("price_drop", "price_drop_fires"),
             ("dereg_risk", "dereg_fires"))
    starts = flags.select(
        "as_of_date", "netuid",
        *[(F.col(c) & ~F.coalesce(F.lag(c).over(w), F.lit(False))).alias(name) for name, c in rules],
    )
    pairs = ", ".join(f"'{name}', `{name}`" for name, _ in rules)
    return starts.selectExpr(
        "as_of_date", "netuid", f"stack({len(rules)}, {pairs}) AS (rule, starts)"
    ).where("starts").select("as_of_date", "netuid", "rule")


def alert_backtest(
    fact: DataFrame, params: AlertParams = DEFAULT_ALERTS
) -> DataFrame:
    """The three rules evaluated on every historical day; rows where any fires."""
    flags = daily_rule_flags(fact, params)
    return flags.where(F.col("flow_z_fires") | F.col("price_drop_fires") | F.col("dereg_fires"))


__all__ = [
    "calendar_returns", "metadata_as_of", "point_in_time_fact", "corrected_fact",
    "daily_risk_rank", "daily_rule_flags", "alert_onsets", "alert_backtest", "FLOW_SUM_COLUMNS",
]


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Written independently over the envelope tables: calendar lags by self-join,
# metadata as known each day by an ASOF join.

CALENDAR_RETURNS_SQL = f"""
WITH d AS ({SUBNET_DAILY_SQL})
SELECT d.netuid, d.as_of_date, d.alpha_price_tao,
  d.alpha_price_tao / nullif(w.alpha_price_tao, 0) - 1 AS price_7d_cal_pct,
  d.alpha_price_tao / nullif(m.alpha_price_tao, 0) - 1 AS price_30d_cal_pct
FROM d
LEFT JOIN d w ON w.netuid = d.netuid AND w.as_of_date = d.as_of_date - 7
LEFT JOIN d m ON m.netuid = d.netuid AND m.as_of_date = d.as_of_date - 30"""

_META_BY_DAY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, CAST(fetched_at AS DATE) AS fetch_date,
    row_number() OVER (PARTITION BY netuid, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC,
      subnet_name DESC NULLS LAST, owner_coldkey DESC NULLS LAST, registered_at DESC NULLS LAST,
      registration_block DESC NULLS LAST, emission_share DESC NULLS LAST,
      emission_enabled DESC NULLS LAST) AS rn
  FROM ({STAGE_SUBNETS_SQL})) WHERE rn = 1"""

POINT_IN_TIME_SQL = f"""
WITH d AS ({SUBNET_DAILY_SQL}), m AS ({_META_BY_DAY_SQL}),
j AS (
  SELECT d.netuid, d.as_of_date, m.subnet_name, m.owner_coldkey, m.emission_share,
    m.emission_enabled, d.alpha_price_tao, d.net_flow_tao, d.price_7d_pct, d.price_30d_pct,
    d.flow_zscore, d.absorption_ratio
  FROM d ASOF LEFT JOIN m ON d.netuid = m.netuid AND d.as_of_date >= m.fetch_date)
SELECT *, emission_share - lag(emission_share, 7) OVER (PARTITION BY netuid ORDER BY as_of_date)
  AS emission_share_7d_delta
FROM j"""

CORRECTED_SQL = f"""
WITH d AS ({SUBNET_DAILY_SQL}), m AS ({_META_BY_DAY_SQL}), f AS ({FLOW_DAILY_DEDUP_SQL}),
j AS (
  SELECT d.netuid, d.as_of_date, m.subnet_name, m.emission_share, d.alpha_price_tao,
    f.net_flow_tao
  FROM d ASOF LEFT JOIN m ON d.netuid = m.netuid AND d.as_of_date >= m.fetch_date
  LEFT JOIN f ON f.netuid = d.netuid AND f.flow_date = d.as_of_date)
SELECT j.*,
  j.alpha_price_tao / nullif(w.alpha_price_tao, 0) - 1 AS price_7d_pct,
  j.alpha_price_tao / nullif(t.alpha_price_tao, 0) - 1 AS price_30d_pct,
  (j.net_flow_tao - (SELECT avg(x.net_flow_tao) FROM j x WHERE x.netuid = j.netuid
     AND x.as_of_date BETWEEN j.as_of_date - 30 AND j.as_of_date - 1))
   / nullif((SELECT stddev_samp(x.net_flow_tao) FROM j x WHERE x.netuid = j.netuid
     AND x.as_of_date BETWEEN j.as_of_date - 30 AND j.as_of_date - 1), 0) AS flow_zscore,
  j.net_flow_tao / nullif(14400 * j.alpha_price_tao, 0) AS absorption_ratio,
  j.emission_share - w.emission_share AS emission_share_7d_delta
FROM j
LEFT JOIN j w ON w.netuid = j.netuid AND w.as_of_date = j.as_of_date - 7
LEFT JOIN j t ON t.netuid = j.netuid AND t.as_of_date = j.as_of_date - 30"""

DAILY_RISK_RANK_SQL = f"""
SELECT as_of_date, netuid, alpha_price_tao,
  CAST(rank() OVER (PARTITION BY as_of_date ORDER BY alpha_price_tao ASC NULLS LAST) AS BIGINT)
    AS risk_rank,
  CAST(count(*) OVER (PARTITION BY as_of_date) AS BIGINT) AS n_entities
FROM ({SUBNET_DAILY_SQL})"""

ALERT_BACKTEST_SQL = f"""
SELECT * FROM (
  SELECT d.as_of_date, d.netuid,
    coalesce(abs(d.flow_zscore) >= 2.5, false) AS flow_z_fires,
    coalesce(d.price_7d_pct <= -0.15, false) AS price_drop_fires,
    coalesce(r.risk_rank <= 5, false) AS dereg_fires
  FROM ({SUBNET_DAILY_SQL}) d JOIN ({DAILY_RISK_RANK_SQL}) r USING (as_of_date, netuid))
WHERE flow_z_fires OR price_drop_fires OR dereg_fires"""

ALERT_ONSETS_SQL = f"""
WITH d AS ({SUBNET_DAILY_SQL}),
f AS (
  SELECT d.as_of_date, d.netuid,
    coalesce(abs(d.flow_zscore) >= 2.5, false) AS flow_z,
    coalesce(d.price_7d_pct <= -0.15, false) AS price_drop,
    coalesce(r.risk_rank <= 5, false) AS dereg_risk
  FROM d JOIN ({DAILY_RISK_RANK_SQL}) r USING (as_of_date, netuid)),
l AS (
  SELECT *, lag(flow_z) OVER w AS p1, lag(price_drop) OVER w AS p2, lag(dereg_risk) OVER w AS p3
  FROM f WINDOW w AS (PARTITION BY netuid ORDER BY as_of_date))
SELECT as_of_date, netuid, 'flow_z' AS rule FROM l WHERE flow_z AND NOT coalesce(p1, false)
UNION ALL SELECT as_of_date, netuid, 'price_drop' FROM l WHERE price_drop AND NOT coalesce(p2, false)
UNION ALL SELECT as_of_date, netuid, 'dereg_risk' FROM l WHERE dereg_risk AND NOT coalesce(p3, false)"""
