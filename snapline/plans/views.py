"""Staging and gold tables exposed to SQL by name.

Analysts query the pipeline's tables with ``spark.sql`` using stable names:
``stg_pool_snapshots``, ``stg_tao_flow``, ``stg_subnets``, ``fct_subnet_daily`` and
``dim_subnet_latest``. Values are bound as parameters, never pasted into SQL text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snapline.plans.daily import SUBNET_DAILY_SQL
from snapline.plans.latest import SUBNET_LATEST_SQL
from snapline.plans.staging import STAGE_POOL_SNAPSHOTS_SQL, STAGE_SUBNETS_SQL, STAGE_TAO_FLOW_SQL

VIEW_NAMES = (
    "stg_pool_snapshots", "stg_tao_flow", "stg_subnets", "fct_subnet_daily", "dim_subnet_latest",
)


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name; returns the names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def view_catalog(spark: SparkSession, names: list[str]) -> DataFrame:
    """(view_name, n_rows, n_columns) of registered views, computed through SQL."""
    parts = [
        f"SELECT '{name}' AS view_name, count(*) AS n_rows, "
        f"{len(spark.table(name).columns)} AS n_columns FROM {name}"
        for name in names
    ]
    return spark.sql(" UNION ALL ".join(parts))


def entity_page(spark: SparkSession, netuid: int) -> DataFrame:
    """All columns of one entity's latest row, with the key bound as a parameter."""
    return spark.sql(
        "SELECT * FROM dim_subnet_latest WHERE netuid = :netuid", args={"netuid": int(netuid)}
    )


# Independent SQL check (DuckDB) over the envelope tables.
VIEW_CATALOG_SQL = f"""
SELECT 'stg_pool_snapshots' AS view_name, count(*) AS n_rows, 12 AS n_columns
  FROM ({STAGE_POOL_SNAPSHOTS_SQL})
UNION ALL SELECT 'stg_tao_flow', count(*), 6 FROM ({STAGE_TAO_FLOW_SQL})
UNION ALL SELECT 'stg_subnets', count(*), 8 FROM ({STAGE_SUBNETS_SQL})
UNION ALL SELECT 'fct_subnet_daily', count(*), 21 FROM ({SUBNET_DAILY_SQL})
UNION ALL SELECT 'dim_subnet_latest', count(*), 23 FROM ({SUBNET_LATEST_SQL})"""
