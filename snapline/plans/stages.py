"""The scheduled stages over a bronze folder in the landing layout.

``<bronze>/<dataset>/dt=YYYY-MM-DD/*.json`` holds landed envelopes; gold tables
live under ``<gold>/``. Each stage reads what the previous one wrote:

1. land:    response pages -> bronze JSON (append only)
2. refresh: bronze JSON -> checked gold tables (full rescan)
3. alerts:  gold tables -> size-capped alert messages
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ALERTS, DEFAULT_METRICS, AlertParams, MetricParams
from snapline.plans import alerts as alert_plans
from snapline.plans.refresh import refresh_gold
from snapline.sources.envelopes import explode_records, read_bronze_json
from snapline.sources.gold import FACT_TABLE, LATEST_TABLE, read_gold


def bronze_records(spark: SparkSession, bronze_root: str, dataset: str) -> DataFrame:
    """Exploded raw records of one dataset's landed JSON envelopes."""
    return explode_records(read_bronze_json(spark, f"{bronze_root.rstrip('/')}/{dataset}"))


def refresh_from_bronze(
    spark: SparkSession, bronze_root: str, gold_root: str, params: MetricParams = DEFAULT_METRICS
) -> DataFrame:
    """Rescan every landed envelope and publish both gold tables; returns the check report."""
    return refresh_gold(
        spark,
        bronze_records(spark, bronze_root, "pools"),
        bronze_records(spark, bronze_root, "tao_flow"),
        bronze_records(spark, bronze_root, "subnets"),
        gold_root,
        params,
    )


def alerts_from_gold(
    spark: SparkSession, gold_root: str, params: AlertParams = DEFAULT_ALERTS
) -> DataFrame:
    """The alert job: prove the fact is readable, evaluate the rules, pack the digest.

    An unreadable gold table raises instead of silently dropping all alerts.
    """
    read_gold(spark, gold_root, FACT_TABLE).agg(F.count(F.lit(1))).first()
    messages = alert_plans.alert_messages(read_gold(spark, gold_root, LATEST_TABLE), params)
    return alert_plans.alert_digest(messages, params)
