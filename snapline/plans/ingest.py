"""Ingest: land fetched response pages as bronze envelopes.

A planned fetch (a ``fetch_runs`` row of an enabled dataset) walks its pages
from page 1 until a page signals no successor, collects the records and lands
one envelope per fetch under ``<bronze>/<dataset>/dt=<UTC fetch date>/``.
A fetch with no page, or whose walked pages include an unreadable body,
fails and lands nothing; the others still land. Landing only appends.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.envelopes import ENVELOPE_SCHEMA, append_bronze, read_bronze_json
from snapline.sources.files import child_names
from snapline.sources.pages import (
    FETCH_KEY,
    assembled_records,
    envelopes_for,
    page_flags,
    utc_fetch_date,
    walked_pages,
)

log = logging.getLogger(__name__)

ENVELOPE_COLUMNS = ("dataset", "run_id", "fetched_at", "endpoint", "row_count", "data", "dt")
OUTCOME_SCHEMA = (
    "dataset string, run_id string, status string, n_pages int, n_records bigint, n_failed bigint"
)


class IngestFailed(RuntimeError):
    """Some planned fetches landed nothing."""


@dataclass
class Landing:
    envelopes: DataFrame  # the landed envelopes, read back from bronze
    outcomes: DataFrame  # one row per planned fetch
    n_failed: int


def planned_fetches(runs: DataFrame, registry: DataFrame, cadence: str | None = None) -> DataFrame:
    """Fetches of enabled datasets, with the registry's ``paginated`` flag.

    With ``cadence`` set, only fetches of that cadence of datasets registered
    with it (an hourly run lands hourly datasets only).
    """
    reg = registry.where(F.col("enabled")).select(
        F.col("name").alias("dataset"), "paginated", F.col("cadence").alias("_reg_cadence")
    )
    fetches = runs.dropDuplicates(list(FETCH_KEY)).join(reg, "dataset")
    if cadence is not None:
        fetches = fetches.where((F.col("cadence") == cadence) & (F.col("_reg_cadence") == cadence))
    return fetches.drop("_reg_cadence")


def fetch_outcomes(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per planned fetch: status ('landed', 'no_pages', 'bad_page'), pages walked,
    records kept, and the number of failed fetches on every row."""
    return _outcomes(_walked(pages, fetches), fetches)


def _walked(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Flags of the pages each planned fetch walks (one row per page)."""
    flags = page_flags(pages).join(fetches.select(*FETCH_KEY, "paginated"), list(FETCH_KEY))
    return walked_pages(flags, F.col("paginated"))


def _outcomes(walked: DataFrame, fetches: DataFrame) -> DataFrame:
    per_fetch = walked.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("_pages"),
        F.sum("n_records").cast("long").alias("_records"),
        F.count_if(~F.col("valid")).alias("_bad"),
    )
    rows = fetches.select(*FETCH_KEY).join(per_fetch, list(FETCH_KEY), "left")
    status = (
        F.when(F.col("_pages").isNull(), F.lit("no_pages"))
        .when(F.col("_bad") > 0, F.lit("bad_page"))
        .otherwise(F.lit("landed"))
    )
    out = rows.select(
        *FETCH_KEY,
        status.alias("status"),
        F.coalesce("_pages", F.lit(0)).cast("int").alias("n_pages"),
        F.when(status == "landed", F.col("_records")).otherwise(F.lit(0)).cast("long").alias(
            "n_records"
        ),
    )
    n_failed = out.where(F.col("status") != "landed").count()
    return out.withColumn("n_failed", F.lit(n_failed).cast("long"))


def landed_envelopes(pages: DataFrame, fetches: DataFrame, outcomes: DataFrame,
                     walked: DataFrame | None = None) -> DataFrame:
    """Envelopes of the fetches that landed, with their UTC fetch date ``dt``."""
    walked = _walked(pages, fetches) if walked is None else walked
    records = assembled_records(pages, walked)
    ok = outcomes.where(F.col("status") == "landed").select(*FETCH_KEY)
    envelopes = envelopes_for(fetches.join(ok, list(FETCH_KEY), "left_semi"), records)
    return envelopes.withColumn("dt", utc_fetch_date(F.col("fetched_at")))


def land(
    pages: DataFrame,
    runs: DataFrame,
    registry: DataFrame,
    bronze_root: str,
    cadence: str | None = None,
    raise_on_failure: bool = False,
) -> Landing:
    """Land every planned fetch's envelope under ``bronze_root`` (append only).

    Failed fetches are counted and logged after the others landed; with
    ``raise_on_failure`` the run then ends with :class:`IngestFailed`.
    """
    spark = pages.sparkSession
    fetches = planned_fetches(runs, registry, cadence).persist()
    # One row per page, reused by the outcomes and every dataset's write.
    walked = _walked(pages, fetches).persist()
    outcomes = _outcomes(walked, fetches).persist()
    envelopes = landed_envelopes(pages, fetches, outcomes, walked).persist()
    try:
        n_failed = outcomes.select("n_failed").first()
        n_failed = int(n_failed[0]) if n_failed else 0
        datasets = [r["dataset"] for r in fetches.select("dataset").distinct().collect()]
        landed = None
        for name in sorted(datasets):
            append_bronze(envelopes.where(F.col("dataset") == name), bronze_root, name)
            part = read_landed(spark, bronze_root, name).select(F.lit(name).alias("dataset"), "*")
            landed = part if landed is None else landed.unionByName(part)
    finally:
        for df in (envelopes, outcomes, walked, fetches):
            df.unpersist()
    if landed is None:
        landed = spark.createDataFrame([], f"dataset STRING, {ENVELOPE_SCHEMA}")
    if n_failed:
        log.warning("%d planned fetches failed and landed nothing", n_failed)
        if raise_on_failure:
            raise IngestFailed(f"{n_failed} planned fetches failed and landed nothing")
    return Landing(landed.select(*ENVELOPE_COLUMNS), outcomes, n_failed)


def read_landed(spark: SparkSession, bronze_root: str, dataset: str) -> DataFrame:
    """Envelopes of one dataset under ``bronze_root``; none where nothing has landed."""
    target = f"{bronze_root.rstrip('/')}/{dataset}"
    if any(not name.startswith(("_", ".")) for name in child_names(spark, target)):
        return read_bronze_json(spark, target)
    return spark.createDataFrame([], ENVELOPE_SCHEMA)
