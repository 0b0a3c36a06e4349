"""Typed records kept per landing date, reduced to one row per entity and day.

Each batch of envelopes is parsed once. Its typed rows are stored, and beside them what they say
about every entity and day: counts, flow sums, the last snapshot and the last metadata. These partial rows
merge in any order, since counts and sums add up and the last row of several last rows is the last of all. So a
batch can be replaced without reading the others, a record that lands late changes its own
day, and the daily fact follows from merged rows without touching raw records.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_METRICS, MetricParams
from snapline.operators.latest import greatest_per_key
from snapline.plans.daily import (
    FACT_COLUMNS,
    FLOW_SUM_COLUMNS,
    META_COLUMNS,
    POOL_VALUE_COLUMNS,
    add_metrics,
)
from snapline.plans.staging import (
    POOL_COLUMNS,
    STAGE_POOL_SNAPSHOTS_SQL,
    STAGE_SUBNETS_SQL,
    STAGE_TAO_FLOW_SQL,
    STAGERS,
    SUBNET_COLUMNS,
)
from snapline.sources.parted import PartedTables

TYPED_TABLES = {"pools": "stg_pool_snapshots", "tao_flow": "stg_tao_flow", "subnets": "stg_subnets"}
PARTIAL_TABLE = "entity_day_parts"
DAY_KEY = ("netuid", "event_date")
COUNTS = ("n_pool", "n_flow", "n_meta")
DAY_COLUMNS = (*DAY_KEY, *COUNTS, *POOL_VALUE_COLUMNS, *FLOW_SUM_COLUMNS, *META_COLUMNS)

_POOL_ORDER = ("snapshot_at", "fetched_at", *[c for c in POOL_COLUMNS if c not in ("netuid", "snapshot_at", "fetched_at")])
_META_ORDER = ("fetched_at", *[c for c in SUBNET_COLUMNS if c not in ("netuid", "fetched_at")])


def day_parts(typed: Mapping[str, DataFrame]) -> DataFrame:
    """What typed rows (with ``dt``) say about each entity and day, one row per landing date and dataset."""

    def reduced(dataset: str, at: str, count: str, *values) -> DataFrame:
        day = F.to_date(at).alias("event_date")
        return typed[dataset].groupBy("dt", "netuid", day).agg(F.count(F.lit(1)).alias(count), *values)

    pools = reduced("pools", "snapshot_at", "n_pool", F.max(F.struct(*_POOL_ORDER)).alias("pool"))
    flows = reduced("tao_flow", "flow_at", "n_flow", *[F.sum(c).alias(c) for c in FLOW_SUM_COLUMNS])
    metadata = reduced("subnets", "fetched_at", "n_meta", F.max(F.struct(*_META_ORDER)).alias("meta"))
    return pools.unionByName(flows, allowMissingColumns=True).unionByName(metadata, allowMissingColumns=True)


def merge_days(parts: DataFrame) -> DataFrame:
    """One row per entity and day from the parts of any number of batches; groups without rows are NULL."""
    merged = parts.groupBy(*DAY_KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
        F.max("pool").alias("pool"),
        *[F.sum(c).alias(c) for c in FLOW_SUM_COLUMNS],
        F.max("meta").alias("meta"),
    )
    return merged.select(
        *DAY_KEY, *COUNTS,
        *[F.col(f"pool.{c}").alias(c) for c in POOL_VALUE_COLUMNS],
        *FLOW_SUM_COLUMNS,
        *[F.col(f"meta.{c}").alias(c) for c in META_COLUMNS],
    )


def fact_from_days(days: DataFrame, params: MetricParams = DEFAULT_METRICS) -> DataFrame:
    """The daily fact from merged day rows alone: days with a snapshot, each with the newest metadata."""
    newest = greatest_per_key(days.where("n_meta > 0"), keys=["netuid"], order=["event_date"], columns=["event_date", *META_COLUMNS])
    rows = days.where("n_pool > 0").drop(*META_COLUMNS).withColumnRenamed("event_date", "as_of_date")
    return add_metrics(rows.join(newest.drop("event_date"), "netuid", "left"), params).select(*FACT_COLUMNS)


class SilverStore:
    """Typed tables and day parts under one folder, replaced batch by batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.tables = PartedTables(spark, path)

    def load(self, records: Mapping[str, DataFrame], batches: Iterable[str]) -> None:
        """Store the records of some landing dates in place of what those dates had.

        ``records`` maps each of the three datasets to its exploded records with ``dt``, all of
        ``batches``. All tables change in one step, so a stopped load leaves no trace and can run again.
        """
        typed = {
            dataset: self.tables.write(name, STAGERS[dataset](records[dataset], keep=("dt",)), "dt")
            for dataset, name in TYPED_TABLES.items()
        }
        parts = day_parts({dataset: self.tables.read_written(written) for dataset, written in typed.items()})
        written = self.tables.write(PARTIAL_TABLE, parts, "dt")
        self.tables.switch([*typed.values(), written], batches)

    def batches(self) -> list[str]:
        """Landing dates loaded so far."""
        return self.tables.parts(PARTIAL_TABLE)

    def typed(self, dataset: str, batches: Iterable[str] | None = None) -> DataFrame:
        """Typed rows of a dataset, with their landing date ``dt``."""
        return self.tables.read(TYPED_TABLES[dataset], batches)

    def days(self, batches: Iterable[str] | None = None) -> DataFrame:
        """One row per entity and day, from all landing dates or from some of them."""
        return merge_days(self.tables.read(PARTIAL_TABLE, batches)).select(*DAY_COLUMNS)


# --- Independent SQL check (DuckDB) ----------------------------------------------
# Day rows straight from all staged records, without batches.

_DAYS = """
SELECT DISTINCT netuid, CAST({at} AS DATE) AS event_date {staged}"""

ENTITY_DAYS_SQL = f"""
WITH p AS MATERIALIZED ({STAGE_POOL_SNAPSHOTS_SQL}), f AS MATERIALIZED ({STAGE_TAO_FLOW_SQL}), m AS MATERIALIZED ({STAGE_SUBNETS_SQL}),
keys AS ({_DAYS.format(at='snapshot_at', staged='FROM p')} UNION {_DAYS.format(at='flow_at', staged='FROM f')}
  UNION {_DAYS.format(at='fetched_at', staged='FROM m')}),
pool AS (SELECT *, CAST(snapshot_at AS DATE) AS event_date, count(*) OVER (PARTITION BY netuid, CAST(snapshot_at AS DATE)) AS n,
    row_number() OVER (PARTITION BY netuid, CAST(snapshot_at AS DATE) ORDER BY snapshot_at DESC, fetched_at DESC,
      block_number DESC NULLS LAST, alpha_price_tao DESC NULLS LAST, root_prop DESC NULLS LAST, fear_greed DESC NULLS LAST,
      tao_reserve DESC NULLS LAST, alpha_reserve DESC NULLS LAST, alpha_outstanding DESC NULLS LAST,
      market_cap_tao DESC NULLS LAST, volume_tao DESC NULLS LAST) AS rn FROM p),
flow AS (SELECT netuid, CAST(flow_at AS DATE) AS event_date, count(*) AS n, sum(net_flow_tao) AS net_flow_tao,
    sum(inflow_tao) AS inflow_tao, sum(outflow_tao) AS outflow_tao FROM f GROUP BY 1, 2),
meta AS (SELECT *, CAST(fetched_at AS DATE) AS event_date, count(*) OVER (PARTITION BY netuid, CAST(fetched_at AS DATE)) AS n,
    row_number() OVER (PARTITION BY netuid, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, subnet_name DESC NULLS LAST,
      owner_coldkey DESC NULLS LAST, registered_at DESC NULLS LAST, registration_block DESC NULLS LAST,
      emission_share DESC NULLS LAST, emission_enabled DESC NULLS LAST) AS rn FROM m)
SELECT k.netuid, k.event_date, coalesce(pool.n, 0) AS n_pool, coalesce(flow.n, 0) AS n_flow, coalesce(meta.n, 0) AS n_meta,
  alpha_price_tao, root_prop, fear_greed, tao_reserve, alpha_reserve, market_cap_tao, volume_tao,
  net_flow_tao, inflow_tao, outflow_tao, subnet_name, owner_coldkey, emission_share, emission_enabled
FROM keys k
LEFT JOIN pool ON pool.netuid = k.netuid AND pool.event_date = k.event_date AND pool.rn = 1
LEFT JOIN flow ON flow.netuid = k.netuid AND flow.event_date = k.event_date
LEFT JOIN meta ON meta.netuid = k.netuid AND meta.event_date = k.event_date AND meta.rn = 1"""
