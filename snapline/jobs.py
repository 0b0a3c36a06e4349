"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables, and returns a DataFrame.

The folder holds one Parquet table per name: the envelope tables
``pool_envelopes``, ``flow_envelopes`` and ``subnet_envelopes`` (one row per
landed envelope), the ingest tables ``api_pages``, ``fetch_runs`` and
``endpoint_registry``. Outputs that must be written (gold tables, landed
bronze, checkpoints) go to a fresh run folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).

Gold tables are built once per session and source folder and then read by
every consumer, as a scheduled deployment would: consumers read the written
tables, never a recomputation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_ALERTS, alert_params
from snapline.operators import quality
from snapline.plans import alerts as alert_plans
from snapline.plans import (
    bronze,
    bursts,
    delegation,
    corrections,
    forecast,
    history,
    incremental,
    ingest,
    intraday,
    outcomes,
    ownership,
    reports,
    restatements,
    risk,
    silver,
    stages,
    views,
)
from snapline.plans.daily import FACT_KEY
from snapline.plans.daily import flow_daily_dedup as _flow_dedup
from snapline.plans.daily import flow_daily_sums as _flow_sums
from snapline.plans.daily import pool_last_snapshot_per_day as _pool_last
from snapline.plans.daily_run import run_day
from snapline.plans.refresh import refresh_gold
from snapline.plans import staging
from snapline.plans.staging import STAGERS
from snapline.session import new_run_dir
from snapline.sources import pages
from snapline.sources.envelopes import (
    DATASETS,
    ENVELOPE_SCHEMA,
    ENVELOPE_TABLES,
    append_bronze,
    explode_records,
    read_bronze_json,
    read_envelopes,
    records_of,
    table_path,
)
from snapline.sources.files import file_states
from snapline.sources.gold import FACT_TABLE, LATEST_TABLE, read_gold
from snapline.streaming import daily_fact, flow_sums, pool_latest, price_drops

# Dashboard "today": the last day of the landed span.
DASHBOARD_TODAY = dt.date(2025, 12, 31)
# Entity shown on the entity page: the most frequently polled one.
PAGE_NETUID = 1

# Gold folder and the state of the landed files it was built from, by application and input folder.
_GOLD_ROOTS: dict[tuple[str, str], tuple[str, tuple]] = {}


def _landed_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever an envelope file is added, replaced or removed."""
    return tuple(file_states(spark, table_path(root, table)) for table in ENVELOPE_TABLES.values())


def staged(spark: SparkSession, root: str, dataset: str, keep=()) -> DataFrame:
    """Staged rows of one dataset ('pools', 'tao_flow' or 'subnets')."""
    return STAGERS[dataset](records_of(spark, root, dataset), keep=keep)


def _refresh(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    gold_root, state = new_run_dir(spark, "gold"), _landed_state(spark, root)
    report = refresh_gold(
        spark,
        records_of(spark, root, "pools"),
        records_of(spark, root, "tao_flow"),
        records_of(spark, root, "subnets"),
        gold_root,
    )
    _GOLD_ROOTS[(spark.sparkContext.applicationId, root)] = gold_root, state
    return gold_root, report


def gold_root(spark: SparkSession, root: str) -> str:
    """Folder of the gold tables of ``root``, built anew when other files have landed since."""
    built = _GOLD_ROOTS.get((spark.sparkContext.applicationId, root))
    if built and built[1] == _landed_state(spark, root):
        return built[0]
    return _refresh(spark, root)[0]


def fact(spark: SparkSession, root: str) -> DataFrame:
    return read_gold(spark, gold_root(spark, root), FACT_TABLE)


def latest(spark: SparkSession, root: str) -> DataFrame:
    return read_gold(spark, gold_root(spark, root), LATEST_TABLE)


# --- staging -------------------------------------------------------------

def stage_pool_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Typed pool snapshots, one row per record per landing."""
    return staged(spark, root, "pools")


def stage_tao_flow(spark: SparkSession, root: str) -> DataFrame:
    """Typed flow records, one row per record per landing."""
    return staged(spark, root, "tao_flow")


def stage_subnets(spark: SparkSession, root: str) -> DataFrame:
    """Typed subnet metadata, one row per record per landing."""
    return staged(spark, root, "subnets")


def _further_records(spark: SparkSession, root: str, table: str) -> DataFrame:
    return explode_records(spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(root, table)))


def stage_validator_yield(spark: SparkSession, root: str) -> DataFrame:
    """Typed validator yield records, one row per record per landing."""
    return staging.stage_validator_yield(_further_records(spark, root, "yield_envelopes"))


def stage_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Typed token transfers, one row per record per landing."""
    return staging.stage_transfers(_further_records(spark, root, "transfer_envelopes"))


# --- reductions ----------------------------------------------------------

def pool_last_snapshot_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Last staged pool snapshot per entity and day, whole row."""
    return _pool_last(staged(spark, root, "pools"))


def flow_daily_sums(spark: SparkSession, root: str) -> DataFrame:
    """Daily flow sums per entity, every landing counted."""
    return _flow_sums(staged(spark, root, "tao_flow"))


def flow_daily_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Daily flow sums counting each distinct record once."""
    return _flow_dedup(staged(spark, root, "tao_flow"))


def intraday_price_bars(spark: SparkSession, root: str) -> DataFrame:
    """Hourly open, high, low and close price per entity."""
    return intraday.price_bars(staged(spark, root, "pools"))


# --- gold ----------------------------------------------------------------

def refresh_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full rescan: stage, build, check and publish both gold tables; report them."""
    return _refresh(spark, root)[1]


def build_subnet_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the gold tables, and read the daily fact back."""
    return read_gold(spark, _refresh(spark, root)[0], FACT_TABLE)


def build_subnet_latest(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish the gold tables, and read the latest table back."""
    return read_gold(spark, _refresh(spark, root)[0], LATEST_TABLE)


def count_exported_fact(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the fact as read back from where it was written."""
    return fact(spark, root).agg(F.count(F.lit(1)).alias("n_rows"))


# --- dashboard -----------------------------------------------------------

def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_kpis(latest(spark, root))


def dashboard_screener(spark: SparkSession, root: str) -> DataFrame:
    return reports.screener(latest(spark, root))


def dashboard_flow_movers(spark: SparkSession, root: str) -> DataFrame:
    return reports.flow_movers(latest(spark, root))


def dashboard_emission_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.emission_trend(fact(spark, root), latest(spark, root), DASHBOARD_TODAY)


def subnet_page_latest(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_latest(latest(spark, root), PAGE_NETUID)


def subnet_page_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.entity_history(fact(spark, root), PAGE_NETUID)


def market_kpis_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.market_kpis_history(fact(spark, root))


def market_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per day: concentration of market cap and emission share, and breadth of flows."""
    return reports.market_concentration(fact(spark, root))


def stale_entities(spark: SparkSession, root: str) -> DataFrame:
    return reports.stale_entities(fact(spark, root), latest(spark, root))


# --- alerts --------------------------------------------------------------

def alert_flow_zscore(spark: SparkSession, root: str) -> DataFrame:
    return alert_plans.flow_z_hits(latest(spark, root))


def alert_price_drop(spark: SparkSession, root: str) -> DataFrame:
    return alert_plans.price_drop_hits(latest(spark, root))


def alert_dereg_risk(spark: SparkSession, root: str) -> DataFrame:
    return alert_plans.dereg_risk_hits(latest(spark, root))


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    return alert_plans.alert_messages(latest(spark, root))


def alert_digest(spark: SparkSession, root: str) -> DataFrame:
    return alert_plans.alert_digest(alert_plans.alert_messages(latest(spark, root)))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert job: prove the fact is readable, evaluate the rules, pack the digest."""
    return stages.alerts_from_gold(spark, gold_root(spark, root), DEFAULT_ALERTS)


# Thresholds of the wider watch list, given as a deployment's settings would give them.
WATCH_SETTINGS = {"ALERT_FLOW_Z": "2.0", "ALERT_PRICE_DROP_7D": "-0.10", "ALERT_DEREG_WITHIN": "10"}


def alerts_with_settings(spark: SparkSession, root: str) -> DataFrame:
    """Alert lines under thresholds set at run time; their digest is written to the run's folder."""
    params = alert_params(WATCH_SETTINGS)
    target = new_run_dir(spark, "alerts")
    alert_plans.alert_messages(latest(spark, root), params).write.parquet(f"{target}/messages")
    messages = spark.read.parquet(f"{target}/messages")
    alert_plans.alert_digest(messages, params).write.parquet(f"{target}/digest")
    return messages


# --- bronze diagnostics --------------------------------------------------

def _envelopes(spark: SparkSession, root: str, datasets=DATASETS) -> dict[str, DataFrame]:
    return {name: read_envelopes(spark, root, name) for name in datasets}


def explode_bronze_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw record of every landed envelope, with its envelope's fetch facts."""
    return bronze.exploded(_envelopes(spark, root))


def bronze_landing_stats(spark: SparkSession, root: str) -> DataFrame:
    return bronze.landing_stats(_envelopes(spark, root))


def peek_first_records(spark: SparkSession, root: str) -> DataFrame:
    return bronze.first_records(_envelopes(spark, root))


def record_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    return bronze.field_inventory(bronze.exploded(_envelopes(spark, root)))


def staging_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return bronze.null_profile(bronze.exploded(_envelopes(spark, root)))


def quarantine_unkeyed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records staging drops, written as a table beside staging and read back."""
    target = f"{new_run_dir(spark, 'quarantine')}/unkeyed_records"
    bronze.quarantined(bronze.exploded(_envelopes(spark, root))).write.parquet(target)
    return spark.read.parquet(target)


def late_record_profile(spark: SparkSession, root: str) -> DataFrame:
    return bronze.late_profile(bronze.exploded(_envelopes(spark, root, ("pools", "tao_flow"))))


def repeated_record_report(spark: SparkSession, root: str) -> DataFrame:
    return bronze.repeated_records(bronze.exploded(_envelopes(spark, root)))


def compact_bronze_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Envelopes rewritten as a record table partitioned by dataset and dt, read back."""
    target = f"{new_run_dir(spark, 'compact')}/records"
    return bronze.compact_records(_envelopes(spark, root), target)


# --- corrections and history ----------------------------------------------

def calendar_day_returns(spark: SparkSession, root: str) -> DataFrame:
    return corrections.calendar_returns(fact(spark, root))


def subnet_daily_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    return corrections.point_in_time_fact(fact(spark, root), staged(spark, root, "subnets"))


def subnet_daily_corrected(spark: SparkSession, root: str) -> DataFrame:
    return corrections.corrected_fact(
        fact(spark, root), _flow_dedup(staged(spark, root, "tao_flow")), staged(spark, root, "subnets")
    )


def daily_risk_rank(spark: SparkSession, root: str) -> DataFrame:
    return corrections.daily_risk_rank(fact(spark, root))


def alert_backtest(spark: SparkSession, root: str) -> DataFrame:
    return corrections.alert_backtest(fact(spark, root))


def alert_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each rule starts firing for an entity (standing breaches once)."""
    return corrections.alert_onsets(fact(spark, root))


def screener_with_alert_flags(spark: SparkSession, root: str) -> DataFrame:
    """The screener with which alert rules fire for each entity today."""
    return reports.screener(latest(spark, root)).select(
        "position", "netuid", "subnet", "emission_share", "flow_zscore", "price_7d_pct",
        "dereg_risk_rank", *alert_plans.rule_flags(),
    )


def snapshot_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_gaps(fact(spark, root))


def orphan_flow_days(spark: SparkSession, root: str) -> DataFrame:
    return history.orphan_flow_days(_flow_sums(staged(spark, root, "tao_flow")), fact(spark, root))


def subnet_metadata_history(spark: SparkSession, root: str) -> DataFrame:
    """Metadata validity intervals, written as a table that later fetches extend."""
    target = f"{new_run_dir(spark, 'history')}/subnet_metadata_history"
    history.metadata_history(staged(spark, root, "subnets")).write.parquet(target)
    return spark.read.parquet(target)


# --- data-quality checks ---------------------------------------------------

def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required key columns of staging and gold."""
    pools = quality.null_counts(staged(spark, root, "pools"), "stg_pool_snapshots", ["netuid"])
    daily_nulls = quality.null_counts(fact(spark, root), FACT_TABLE, ["netuid", "as_of_date"])
    latest_nulls = quality.null_counts(latest(spark, root), LATEST_TABLE, ["netuid"])
    return pools.unionByName(daily_nulls).unionByName(latest_nulls)


def check_unique_netuid(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_values(latest(spark, root), "netuid")


def check_fact_key_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.repeated_keys(fact(spark, root), ["netuid", "as_of_date"])


# --- ingest ----------------------------------------------------------------

def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def extract_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records of every distinct landed response page, whatever the body's shape."""
    return pages.page_records(_table(spark, root, "api_pages"))


def page_has_next(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct page: its record count and whether another page follows."""
    return pages.page_flags(_table(spark, root, "api_pages")).select(
        "dataset", "run_id", "page", "n_records", "has_next"
    )


def assemble_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each fetch's records in page order, up to its first page without a successor."""
    api_pages = _table(spark, root, "api_pages")
    return pages.assembled_records(api_pages, pages.walked_pages(pages.page_flags(api_pages)))


def build_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """One envelope per planned fetch with its assembled records."""
    api_pages = _table(spark, root, "api_pages")
    records = pages.assembled_records(api_pages, pages.walked_pages(pages.page_flags(api_pages)))
    return pages.envelopes_for(_table(spark, root, "fetch_runs"), records)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per planned fetch of an enabled dataset: landed, no pages, or an unreadable page."""
    fetches = ingest.planned_fetches(
        _table(spark, root, "fetch_runs"), _table(spark, root, "endpoint_registry")
    )
    return ingest.fetch_outcomes(_table(spark, root, "api_pages"), fetches)


def _land(spark: SparkSession, root: str, cadence: str | None) -> DataFrame:
    bronze_root = f"{new_run_dir(spark, 'bronze')}"
    landing = ingest.land(
        _table(spark, root, "api_pages"),
        _table(spark, root, "fetch_runs"),
        _table(spark, root, "endpoint_registry"),
        bronze_root,
        cadence=cadence,
    )
    return landing.envelopes


def land_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily ingest: land every planned fetch as a bronze envelope; returns what landed."""
    return _land(spark, root, None)


def land_hourly_pools(spark: SparkSession, root: str) -> DataFrame:
    """Hourly ingest: land the hourly fetches of hourly datasets only."""
    return _land(spark, root, "hourly")


# --- incremental and streaming -----------------------------------------------

UPSERT_CUTOFF = "2025-12-24"
UPSERT_COLUMNS = (
    "netuid", "as_of_date", "subnet_name", "emission_share", "alpha_price_tao", "net_flow_tao",
    "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio",
)


def upsert_daily_fact(spark: SparkSession, root: str) -> DataFrame:
    """A stored fact built from envelopes landed through the cutoff, then merged with
    the envelopes landed after it (only touched entities are recomputed)."""
    store = incremental.FactStore(
        spark, new_run_dir(spark, "fact-store"), buckets=incremental.buckets_for(_landed_records(spark, root))
    )
    for batch, landed in (
        (f"through-{UPSERT_CUTOFF}", F.col("dt") <= F.lit(UPSERT_CUTOFF)),
        (f"after-{UPSERT_CUTOFF}", F.col("dt") > F.lit(UPSERT_CUTOFF)),
    ):
        records = {
            name: explode_records(read_envelopes(spark, root, name).where(landed))
            for name in DATASETS
        }
        store.apply(batch, records)
    return store.read_fact().select(*UPSERT_COLUMNS)


def _landed_records(spark: SparkSession, root: str) -> int:
    """Records landed so far, summed from the envelopes' row counts (one column read)."""
    total = 0
    for name in DATASETS:
        path = table_path(root, ENVELOPE_TABLES[name])
        total += spark.read.parquet(path).agg(F.sum("row_count")).first()[0] or 0
    return int(total)


def stream_flow_daily_sums(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-flow-sums")
    return flow_sums.run(spark, root, f"{run}/table", f"{run}/checkpoint")


def stream_pool_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-pool-latest")
    buckets = incremental.buckets_for(_landed_records(spark, root) // 100)
    return pool_latest.run(spark, root, f"{run}/table", f"{run}/checkpoint", buckets=buckets)


def stream_subnet_daily_incremental(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream-daily")
    fact_rows = daily_fact.run(
        spark, root, f"{run}/store", f"{run}/checkpoint",
        buckets=incremental.buckets_for(_landed_records(spark, root)),
    )
    return fact_rows.select(
        "netuid", "as_of_date", "alpha_price_tao", "net_flow_tao", "emission_share",
        "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio",
    )


# --- risk ranks and forecast ---------------------------------------------------

def approx_global_price_rank(spark: SparkSession, root: str) -> DataFrame:
    """Approximate cross-entity price rank from a quantile sketch, within 0.1% of the rows."""
    return risk.approx_price_rank(latest(spark, root))


def ema_price_dereg_rank(spark: SparkSession, root: str) -> DataFrame:
    """Risk rank by each entity's exponentially weighted mean price."""
    return risk.ema_dereg_rank(fact(spark, root), latest(spark, root))


def price_drop_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Drop probability for each entity's latest day from a model fitted on earlier days."""
    model_dir = f"{new_run_dir(spark, 'forecast')}/model"
    return forecast.fit_and_score(fact(spark, root), model_dir).scores


# --- storage and SQL access -------------------------------------------------

def scan_bronze_json(spark: SparkSession, root: str) -> DataFrame:
    """The envelope tables landed in the JSON layout, then scanned back with the declared schema."""
    bronze_root = new_run_dir(spark, "bronze-json")
    out = None
    for name in DATASETS:
        target = append_bronze(read_envelopes(spark, root, name), bronze_root, name)
        part = read_bronze_json(spark, target).select(F.lit(name).alias("dataset"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def named_views(spark: SparkSession, root: str) -> DataFrame:
    """Staging and gold tables registered as SQL views; their sizes, queried through SQL."""
    names = views.register_views({
        "stg_pool_snapshots": staged(spark, root, "pools"),
        "stg_tao_flow": staged(spark, root, "tao_flow"),
        "stg_subnets": staged(spark, root, "subnets"),
        FACT_TABLE: fact(spark, root),
        LATEST_TABLE: latest(spark, root),
    })
    return views.view_catalog(spark, names)


def yield_trap_alert(spark: SparkSession, root: str) -> DataFrame:
    """Entities whose validators yield much while the price falls."""
    return alert_plans.yield_trap_hits(latest(spark, root), stage_validator_yield(spark, root))


def owner_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of an entity's owner key across metadata fetches."""
    return history.owner_changes(history.metadata_history(staged(spark, root, "subnets")))


def owner_sell_alert(spark: SparkSession, root: str) -> DataFrame:
    """Large transfers to an exchange by the account that owned an entity at that moment."""
    return ownership.owner_sales(stage_transfers(spark, root), staged(spark, root, "subnets"))


def indirect_owner_sells(spark: SparkSession, root: str) -> DataFrame:
    """Owners' large transfers that other accounts pass on to an exchange within days."""
    return ownership.indirect_sales(stage_transfers(spark, root), staged(spark, root, "subnets"))


def _silver(spark: SparkSession, root: str) -> silver.SilverStore:
    """Typed records and day rows of everything that has landed, each landing date parsed once."""
    store = silver.SilverStore(spark, new_run_dir(spark, "silver"))
    envelopes = _envelopes(spark, root)
    dates = None
    for env in envelopes.values():
        dates = env.select("dt") if dates is None else dates.union(env.select("dt"))
    store.load({name: explode_records(env) for name, env in envelopes.items()}, [r.dt for r in dates.distinct().collect()])
    return store


def entity_daily_silver(spark: SparkSession, root: str) -> DataFrame:
    """Typed tables per landing date, reduced to one row per entity and day."""
    return _silver(spark, root).days()


# The last day reported before the backfill.
REPORTED_THROUGH = "2025-11-17"


def fact_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Daily numbers reported before the backfill that have changed since, with both values."""
    store = _silver(spark, root)
    known = store.days([date for date in store.batches() if date <= REPORTED_THROUGH])
    old, new = silver.fact_from_days(known), silver.fact_from_days(store.days())
    reported = new.where(F.col("as_of_date") <= F.lit(REPORTED_THROUGH))
    old = old.where(F.col("as_of_date") <= F.lit(REPORTED_THROUGH))
    return restatements.changed_values(old, reported, FACT_KEY, restatements.RESTATED_METRICS)


# Landing dates before this one are kept as compacted records.
COMPACT_BEFORE = "2025-12-01"


def refresh_from_compacted_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Compact old landing dates, then refresh gold from them and the newer envelopes; returns the fact."""
    run, envelopes = new_run_dir(spark, "monthly"), _envelopes(spark, root)
    compacted = bronze.CompactedBronze(spark, f"{run}/compacted")
    compacted.compact(envelopes, COMPACT_BEFORE)
    refresh_gold(spark, *[compacted.records(envelopes, name, COMPACT_BEFORE) for name in DATASETS], f"{run}/gold")
    return read_gold(spark, f"{run}/gold", FACT_TABLE)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled day: land planned fetches, refresh gold over old and new envelopes, alert."""
    tables = [_table(spark, root, name) for name in ("api_pages", "fetch_runs", "endpoint_registry")]
    return run_day(_envelopes(spark, root), *tables, new_run_dir(spark, "day"))


def flow_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of unbroken daily inflow or outflow per entity."""
    return bursts.flow_bursts(flow_daily_dedup(spark, root))


def delegation_returns(spark: SparkSession, root: str) -> DataFrame:
    """What staking with each validator earned per entity and month, price change included."""
    return delegation.delegation_returns(stage_validator_yield(spark, root), pool_last_snapshot_per_day(spark, root))


def alert_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """What prices did after each alert rule fired."""
    return outcomes.alert_outcomes(fact(spark, root), alert_backtest(spark, root))


def drop_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows for price-drop models, written as Parquet for training jobs and read back."""
    target = f"{new_run_dir(spark, 'training')}/price_drops"
    outcomes.drop_training_rows(fact(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


def stream_alert_onsets(spark: SparkSession, root: str) -> DataFrame:
    """Price drops of 15% within a week, reported once as their envelopes land."""
    run = new_run_dir(spark, "stream-onsets")
    return price_drops.run(spark, root, f"{run}/alerts", f"{run}/checkpoint")
