"""The scheduled transform: bronze envelopes -> staged tables -> gold tables.

A full rescan of every landed envelope each run: late records land on their
own event date, and rerunning after a stop rebuilds the same tables. Gold
tables are checked before they replace the published ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_METRICS, MetricParams
from snapline.plans.daily import FACT_KEY, SUBNET_DAILY_SQL, build_fact, sorted_fact
from snapline.plans.latest import SUBNET_LATEST_SQL, build_latest
from snapline.plans.staging import (
    STAGE_POOL_SNAPSHOTS_SQL,
    stage_pool_snapshots,
    stage_subnets,
    stage_tao_flow,
)
from snapline.sources.gold import FACT_TABLE, LATEST_TABLE, publish, read_gold

REPORT_SCHEMA = "table_name string, n_rows bigint, n_null_keys bigint, n_dup_keys bigint"


def refresh_gold(
    spark: SparkSession,
    pool_records: DataFrame,
    flow_records: DataFrame,
    subnet_records: DataFrame,
    gold_root: str,
    params: MetricParams = DEFAULT_METRICS,
) -> DataFrame:
    """Build, check and publish the daily fact, then the latest table from the written fact.

    Inputs are exploded raw records (``rec``, ``fetched_at``) of the three
    datasets. Returns one report row per table written:
    (table_name, n_rows, n_null_keys, n_dup_keys).
    """
    # The staged-key check is observed while the fact is computed: no extra pass.
    staged_check = Observation("stg_pool_snapshots")
    pools = stage_pool_snapshots(pool_records).observe(
        staged_check, F.count_if(F.col("netuid").isNull()).alias("n_null_netuid")
    )

    def staged_problem() -> str | None:
        n_null = staged_check.get.get("n_null_netuid", 0)
        return f"stg_pool_snapshots: {n_null} rows with a NULL netuid" if n_null else None

    fact = sorted_fact(
        build_fact(pools, stage_tao_flow(flow_records), stage_subnets(subnet_records), params)
    )
    fact_report = publish(fact, gold_root, FACT_TABLE, FACT_KEY, upstream_check=staged_problem)
    latest = build_latest(read_gold(spark, gold_root, FACT_TABLE))
    latest_report = publish(latest.orderBy("netuid"), gold_root, LATEST_TABLE, ["netuid"])
    return spark.createDataFrame(
        [tuple(r[c] for c in ("table_name", "n_rows", "n_null_keys", "n_dup_keys"))
         for r in (fact_report, latest_report)],
        REPORT_SCHEMA,
    )


# --- Independent SQL check (DuckDB) ----------------------------------------------
# The data-quality checks written independently over the envelope tables.

REQUIRED_COLUMNS_SQL = f"""
SELECT 'stg_pool_snapshots' AS table_name, 'netuid' AS column_name,
  count(*) FILTER (WHERE netuid IS NULL) AS n_null FROM ({STAGE_POOL_SNAPSHOTS_SQL})
UNION ALL SELECT 'fct_subnet_daily', 'netuid', count(*) FILTER (WHERE netuid IS NULL)
  FROM ({SUBNET_DAILY_SQL})
UNION ALL SELECT 'fct_subnet_daily', 'as_of_date', count(*) FILTER (WHERE as_of_date IS NULL)
  FROM ({SUBNET_DAILY_SQL})
UNION ALL SELECT 'dim_subnet_latest', 'netuid', count(*) FILTER (WHERE netuid IS NULL)
  FROM ({SUBNET_LATEST_SQL})"""

UNIQUE_NETUID_SQL = f"""
SELECT netuid, count(*) AS n FROM ({SUBNET_LATEST_SQL}) WHERE netuid IS NOT NULL
GROUP BY netuid HAVING count(*) > 1"""

FACT_KEY_UNIQUE_SQL = f"""
SELECT netuid, as_of_date, count(*) AS n FROM ({SUBNET_DAILY_SQL})
GROUP BY netuid, as_of_date HAVING count(*) > 1"""

GOLD_REPORT_SQL = f"""
SELECT 'fct_subnet_daily' AS table_name, count(*) AS n_rows,
  count(*) FILTER (WHERE netuid IS NULL OR as_of_date IS NULL) AS n_null_keys,
  (SELECT count(*) FROM (SELECT 1 FROM ({SUBNET_DAILY_SQL}) GROUP BY netuid, as_of_date
                         HAVING count(*) > 1)) AS n_dup_keys
FROM ({SUBNET_DAILY_SQL})
UNION ALL
SELECT 'dim_subnet_latest', count(*), count(*) FILTER (WHERE netuid IS NULL),
  (SELECT count(*) FROM (SELECT 1 FROM ({SUBNET_LATEST_SQL}) GROUP BY netuid
                         HAVING count(*) > 1))
FROM ({SUBNET_LATEST_SQL})"""

EXPORTED_COUNT_SQL = f"SELECT count(*) AS n_rows FROM ({SUBNET_DAILY_SQL})"
