"""The scheduled day as one job: land the planned fetches, refresh gold, alert.

Each stage works in a folder of its own and is noted when it has finished. A run that stopped goes on after its
last finished stage; what an unfinished stage left is not read by anyone. So no
fetch counts twice, however often a run is started.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ALERTS, AlertParams
from snapline.plans import ingest
from snapline.plans.alerts import alert_digest, alert_messages
from snapline.plans.refresh import refresh_gold
from snapline.sources.envelopes import DATASETS, explode_records
from snapline.sources.files import child_names, exists
from snapline.sources.gold import LATEST_TABLE, read_gold

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    "netuid", "as_of_date", "subnet_name", "emission_share", "alpha_price_tao", "net_flow_tao",
    "price_7d_pct", "flow_zscore", "dereg_risk_rank", "active_subnets",
)


class ResumableRun:
    """Stages under one folder, each done once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def finished(self) -> list[str]:
        done = f"{self.path}/finished"
        return [name for name in child_names(self.spark, done) if exists(self.spark, f"{done}/{name}/_SUCCESS")]

    def stage(self, name: str, work: Callable[[str], dict]) -> dict:
        """Facts that stage ``name`` gave; it runs now, in a new folder, unless it has finished before."""
        if name not in self.finished():
            facts = work(f"{self.path}/{name}-{uuid.uuid4().hex[:12]}")
            note = self.spark.createDataFrame([(json.dumps(facts),)], "facts string").coalesce(1)
            note.write.mode("overwrite").parquet(f"{self.path}/finished/{name}")
        return json.loads(self.spark.read.parquet(f"{self.path}/finished/{name}").first()["facts"])


def run_day(
    landed: Mapping[str, DataFrame],
    pages: DataFrame,
    fetches: DataFrame,
    registry: DataFrame,
    path: str,
    params: AlertParams = DEFAULT_ALERTS,
) -> DataFrame:
    """Run or finish the day whose work lies at ``path``; one row per entity with its number of alerts.

    ``landed`` maps each dataset to the envelopes landed before. Failed fetches land nothing, stop nothing
    and are counted in the log. Gold tables are replaced in full after their keys are checked;
    alert lines and the messages they are packed into are written to the alert stage's folder.
    """
    spark = pages.sparkSession
    run, gold = ResumableRun(spark, path), f"{path.rstrip('/')}/gold"

    def land(folder: str) -> dict:
        return {"bronze": folder, "n_failed": ingest.land(pages, fetches, registry, folder).n_failed}

    def refresh(_: str) -> dict:
        def records(dataset: str) -> DataFrame:
            new = ingest.read_landed(spark, landing["bronze"], dataset)
            return explode_records(landed[dataset], dataset).unionByName(explode_records(new, dataset))

        refresh_gold(spark, *map(records, DATASETS), gold)
        return {}

    def alert(folder: str) -> dict:
        alert_messages(read_gold(spark, gold, LATEST_TABLE), params).write.parquet(f"{folder}/lines")
        alert_digest(spark.read.parquet(f"{folder}/lines"), params).write.parquet(f"{folder}/messages")
        return {"lines": f"{folder}/lines", "messages": f"{folder}/messages"}

    landing = run.stage("land", land)
    run.stage("refresh", refresh)
    alerts = run.stage("alert", alert)
    if landing["n_failed"]:
        log.warning("%d planned fetches failed and landed nothing", landing["n_failed"])
    lines = spark.read.parquet(alerts["lines"]).groupBy("netuid").agg(F.count(F.lit(1)).cast("int").alias("n"))
    latest = read_gold(spark, gold, LATEST_TABLE).select(*SUMMARY_COLUMNS)
    return latest.join(lines, "netuid", "left").select(*SUMMARY_COLUMNS, F.coalesce("n", F.lit(0)).alias("n_alerts"))
