"""The latest table: each entity's newest fact row, ranked across entities.

There is no recency cut: an entity that stopped reporting keeps its last row,
counts as active, gets ranked and can alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapline.operators.latest import greatest_per_key
from snapline.operators.ranking import rank_ascending
from snapline.plans.daily import FACT_COLUMNS, SUBNET_DAILY_SQL

LATEST_COLUMNS = (*FACT_COLUMNS, "dereg_risk_rank", "active_subnets")


def latest_rows(fact: DataFrame) -> DataFrame:
    """Each entity's row with the largest as_of_date, all fact columns unchanged."""
    values = [c for c in FACT_COLUMNS if c != "netuid"]
    return greatest_per_key(fact, keys=["netuid"], order=["as_of_date"], columns=values)


def build_latest(fact: DataFrame) -> DataFrame:
    """Latest rows plus ``dereg_risk_rank`` (rank by lowest price, NULLs last) and
    ``active_subnets`` (number of latest rows)."""
    ranked = rank_ascending(
        latest_rows(fact),
        "alpha_price_tao",
        name="dereg_risk_rank",
        count_name="active_subnets",
    )
    return ranked.select(*LATEST_COLUMNS)


# Independent SQL check (DuckDB) over the envelope tables; tests compare with it.
SUBNET_LATEST_SQL = f"""
WITH fact AS ({SUBNET_DAILY_SQL}),
newest AS (
  SELECT fact.* FROM fact
  JOIN (SELECT netuid, max(as_of_date) AS as_of_date FROM fact GROUP BY netuid) m
    USING (netuid, as_of_date)),
priced AS (SELECT count(alpha_price_tao) AS n_priced, count(*) AS n_all FROM newest)
SELECT newest.*,
  CAST(CASE WHEN newest.alpha_price_tao IS NULL THEN 1 + priced.n_priced
       ELSE 1 + (SELECT count(*) FROM newest other
                 WHERE other.alpha_price_tao < newest.alpha_price_tao) END AS BIGINT)
    AS dereg_risk_rank,
  CAST(priced.n_all AS BIGINT) AS active_subnets
FROM newest, priced"""
