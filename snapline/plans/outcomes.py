"""What followed: prices after alerts, and labelled rows for models that predict price drops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.operators.timeseries import entity_window, lag_return
from snapline.plans.corrections import ALERT_BACKTEST_SQL
from snapline.plans.daily import SUBNET_DAILY_SQL

ROWS_AHEAD = 7
DROP = -0.15
TEST_START = dt.date(2025, 11, 1)
EVERY_DAY = "any_day"
_FLAGS = {"flow_z": "flow_z_fires", "price_drop": "price_drop_fires", "dereg_risk": "dereg_fires"}


def _later_return(ahead: int) -> Column:
    """Price ``ahead`` fact rows later over the current one, less 1; NULL without both prices."""
    later = F.lead("alpha_price_tao", ahead).over(entity_window("netuid", "as_of_date"))
    return F.try_divide(later, F.col("alpha_price_tao")) - F.lit(1.0)


def alert_outcomes(fact: DataFrame, backtest: DataFrame, ahead: int = ROWS_AHEAD) -> DataFrame:
    """Per alert rule: firings, those with a known price ``ahead`` rows later, its mean change and share of falls.

    ``backtest`` flags the rules of every day. The rule ``any_day`` fires on every row of the fact, for comparison.
    Every rule has a row, also without firings.
    """
    changes = fact.select("netuid", "as_of_date", _later_return(ahead).alias("outcome"))
    flags = backtest.select("netuid", F.col("as_of_date"), *_FLAGS.values())
    rows = changes.join(flags, ["netuid", "as_of_date"], "left")
    fired = {EVERY_DAY: F.lit(True), **{rule: F.coalesce(F.col(flag), F.lit(False)) for rule, flag in _FLAGS.items()}}
    # All rules are counted in one pass and then laid out as rows.
    counted = rows.agg(*[
        F.struct(
            F.count_if(f).alias("n_firings"),
            F.count(F.when(f, F.col("outcome"))).alias("n_known"),
            F.avg(F.when(f, F.col("outcome"))).alias("mean_outcome"),
            F.avg(F.when(f, (F.col("outcome") < 0).cast("double"))).alias("share_fell"),
        ).alias(rule)
        for rule, f in fired.items()
    ])
    one = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("c")) for rule in fired])).alias("r")
    return counted.select(one).select("r.rule", "r.c.*")


def drop_training_rows(fact: DataFrame, test_start: dt.date = TEST_START, ahead: int = ROWS_AHEAD, drop: float = DROP) -> DataFrame:
    """Features of every fact row from earlier rows, whether the price then dropped, and the part of the split.

    Lags count rows, as the fact's own returns do. A row is for training only if the row that decides its
    label is dated before ``test_start``; rows between are ``gap``, so that no label reaches into the test period.
    """
    w = entity_window("netuid", "as_of_date")
    lagged = [F.lag(c, n).over(w).alias(f"{name}_lag_{n}") for c, name in (("net_flow_tao", "net_flow"), ("absorption_ratio", "absorption")) for n in (1, 7)]
    returns = [lag_return("alpha_price_tao", n, w).alias(f"price_ret_{n}") for n in (1, 7)]
    rows = fact.select(
        "netuid", "as_of_date", *lagged, *returns,
        (_later_return(ahead) <= F.lit(drop)).alias("dropped"), F.lead("as_of_date", ahead).over(w).alias("_decided"),
    )
    split = (
        F.when(F.col("dropped").isNull(), F.lit("unlabelled"))
        .when(F.col("as_of_date") >= F.lit(test_start), F.lit("test"))
        .when(F.col("_decided") < F.lit(test_start), F.lit("train"))
        .otherwise(F.lit("gap"))
    )
    return rows.select(*rows.columns[:-1], split.alias("split"))


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Rows are numbered and joined with the rows that lie n numbers away, instead of windows with lags.

_NUMBERED = f"""
f AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY netuid ORDER BY as_of_date) AS k FROM ({SUBNET_DAILY_SQL}))"""

ALERT_OUTCOMES_SQL = f"""
WITH {_NUMBERED},
o AS (SELECT f.netuid, f.as_of_date, CASE WHEN f.alpha_price_tao <> 0 THEN n.alpha_price_tao / f.alpha_price_tao - 1 END AS outcome
  FROM f LEFT JOIN f n ON n.netuid = f.netuid AND n.k = f.k + 7),
b AS MATERIALIZED ({ALERT_BACKTEST_SQL}),
fired AS (
  SELECT 'any_day' AS rule, netuid, as_of_date FROM f
  UNION ALL SELECT 'flow_z', netuid, as_of_date FROM b WHERE flow_z_fires
  UNION ALL SELECT 'price_drop', netuid, as_of_date FROM b WHERE price_drop_fires
  UNION ALL SELECT 'dereg_risk', netuid, as_of_date FROM b WHERE dereg_fires)
SELECT r.rule, count(fired.netuid) AS n_firings, count(o.outcome) AS n_known, avg(o.outcome) AS mean_outcome,
  avg(CASE WHEN o.outcome < 0 THEN 1.0 WHEN o.outcome >= 0 THEN 0.0 END) AS share_fell
FROM (VALUES ('any_day'), ('flow_z'), ('price_drop'), ('dereg_risk')) r(rule)
LEFT JOIN fired ON fired.rule = r.rule
LEFT JOIN o ON o.netuid = fired.netuid AND o.as_of_date = fired.as_of_date
GROUP BY r.rule"""

DROP_TRAINING_SQL = f"""
WITH {_NUMBERED},
x AS (SELECT f.netuid, f.as_of_date, l1.net_flow_tao AS net_flow_lag_1, l7.net_flow_tao AS net_flow_lag_7,
    l1.absorption_ratio AS absorption_lag_1, l7.absorption_ratio AS absorption_lag_7,
    CASE WHEN l1.alpha_price_tao <> 0 THEN f.alpha_price_tao / l1.alpha_price_tao - 1 END AS price_ret_1,
    CASE WHEN l7.alpha_price_tao <> 0 THEN f.alpha_price_tao / l7.alpha_price_tao - 1 END AS price_ret_7,
    CASE WHEN f.alpha_price_tao <> 0 THEN n.alpha_price_tao / f.alpha_price_tao - 1 <= -0.15 END AS dropped, n.as_of_date AS decided
  FROM f LEFT JOIN f l1 ON l1.netuid = f.netuid AND l1.k = f.k - 1 LEFT JOIN f l7 ON l7.netuid = f.netuid AND l7.k = f.k - 7
  LEFT JOIN f n ON n.netuid = f.netuid AND n.k = f.k + 7)
SELECT * EXCLUDE (decided), CASE WHEN dropped IS NULL THEN 'unlabelled' WHEN as_of_date >= DATE '2025-11-01' THEN 'test'
  WHEN decided < DATE '2025-11-01' THEN 'train' ELSE 'gap' END AS split
FROM x"""
