"""End-to-end properties: round trips through storage, the odd tables, the scheduled stages, the model."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from snapline import jobs
from snapline.plans import alerts, daily, forecast, latest, staging
from snapline.plans.staging import STAGERS
from snapline.sources.envelopes import (
    DATASETS,
    append_bronze,
    explode_records,
    read_bronze_json,
    read_envelopes,
)
from tests.compare import assert_same_rows
from tests.conftest import ENVELOPE_TABLES, data_dir


def test_staging_from_compacted_records_is_unchanged(spark, sf):
    compacted = jobs.compact_bronze_to_parquet(spark, sf)
    assert compacted.count() == jobs.explode_bronze_records(spark, sf).count()
    for name in DATASETS:
        direct = jobs.staged(spark, sf, name)
        again = STAGERS[name](compacted.where(F.col("dataset") == name))
        assert direct.exceptAll(again).count() == 0 and again.exceptAll(direct).count() == 0


def test_bronze_json_round_trip(spark, tmp_path):
    root = data_dir("sf0.001")
    for name in DATASETS:
        envelopes = read_envelopes(spark, root, name)
        target = append_bronze(envelopes, str(tmp_path / "bronze"), name)
        back = read_bronze_json(spark, target)
        assert back.count() == envelopes.count()
        direct = STAGERS[name](explode_records(envelopes))
        again = STAGERS[name](explode_records(back))
        assert direct.exceptAll(again).count() == 0 and again.exceptAll(direct).count() == 0


def test_appending_never_replaces_landed_files(spark, tmp_path):
    envelopes = read_envelopes(spark, data_dir("sf0.001"), "tao_flow")
    target = append_bronze(envelopes, str(tmp_path / "bronze"), "tao_flow")
    append_bronze(envelopes, str(tmp_path / "bronze"), "tao_flow")
    assert read_bronze_json(spark, target).count() == 2 * envelopes.count()


@pytest.fixture(scope="module")
def odd_duck():
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for table in ENVELOPE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{odd}/{table}.parquet')")
    yield con
    con.close()


def test_odd_tables_match_independent_sql(spark, odd_duck):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    report = {r.table_name: r for r in jobs.refresh_gold_tables(spark, odd).collect()}
    assert all(r.n_null_keys == 0 and r.n_dup_keys == 0 for r in report.values())
    assert_same_rows(jobs.stage_pool_snapshots(spark, odd), odd_duck.execute(staging.STAGE_POOL_SNAPSHOTS_SQL).fetchall())
    assert_same_rows(jobs.stage_subnets(spark, odd), odd_duck.execute(staging.STAGE_SUBNETS_SQL).fetchall())
    assert_same_rows(jobs.build_subnet_daily(spark, odd), odd_duck.execute(daily.SUBNET_DAILY_SQL).fetchall())
    assert_same_rows(jobs.build_subnet_latest(spark, odd), odd_duck.execute(latest.SUBNET_LATEST_SQL).fetchall())


def test_fact_is_written_in_date_then_entity_order(spark, sf):
    rows = [(r.as_of_date, r.netuid) for r in jobs.build_subnet_daily(spark, sf).collect()]
    assert rows == sorted(rows)


def test_forecast_finds_a_planted_signal(spark, tmp_path):
    rng = random.Random(1)
    rows = []
    # Made-up entities with a persistent flow z-score that drives the price drift:
    # sustained outflows precede sustained price falls.
    for n in range(40):
        price, z = 1.0, 0.0
        for d in range(200):
            z = 0.9 * z + rng.gauss(0, 0.44)
            rows.append((n, dt.date(2025, 1, 1) + dt.timedelta(days=d), price, z))
            price *= 1 + 0.05 * z + rng.gauss(0, 0.005)
    fact = spark.createDataFrame(rows, "netuid int, as_of_date date, alpha_price_tao double, flow_zscore double")
    fact = fact.select(
        "*", F.lit(None).cast("double").alias("price_7d_pct"),
        F.lit(None).cast("double").alias("price_30d_pct"), F.lit(0.0).alias("absorption_ratio"),
    )
    result = forecast.fit_and_score(fact, str(tmp_path / "model"))
    assert result.holdout_auc is not None and result.holdout_auc > 0.75
    assert result.scores.count() == 40


def test_metadata_history_extends_by_merge(spark, sf):
    from snapline.plans import history

    subnets = jobs.staged(spark, sf, "subnets")
    late = F.pmod(F.xxhash64("fetched_at"), F.lit(3)) == 0  # fetches that land after the others
    stored = history.metadata_history(subnets.where(~late))
    extended = history.extend_history(stored, subnets, subnets.where(late))
    full = history.metadata_history(subnets)
    assert extended.exceptAll(full).count() == 0 and full.exceptAll(extended).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_yield_traps_match_sql(spark, all_tables, scale):
    hits = jobs.yield_trap_alert(spark, data_dir(scale))
    assert_same_rows(hits, all_tables(scale).execute(alerts.YIELD_TRAP_SQL).fetchall())


def test_pages_to_bronze_to_gold_to_alerts(spark, tmp_path):
    from snapline.plans import ingest, stages

    root = data_dir("sf0.001")
    bronze = str(tmp_path / "bronze")
    # Earlier landings, then today's fetches landed from their response pages.
    for name in DATASETS:
        append_bronze(read_envelopes(spark, root, name), bronze, name)
    landing = ingest.land(
        spark.read.parquet(f"{root}/api_pages.parquet"),
        spark.read.parquet(f"{root}/fetch_runs.parquet"),
        spark.read.parquet(f"{root}/endpoint_registry.parquet"),
        bronze,
    )
    assert landing.envelopes.count() > 0
    gold = str(tmp_path / "gold")
    report = {r.table_name: r for r in stages.refresh_from_bronze(spark, bronze, gold).collect()}
    assert report["fct_subnet_daily"].n_rows > 0 and report["dim_subnet_latest"].n_dup_keys == 0
    expected = jobs.staged(spark, root, "pools").count()
    landed_pools = stages.bronze_records(spark, bronze, "pools")
    assert staging.stage_pool_snapshots(landed_pools).count() > expected
    chunks = stages.alerts_from_gold(spark, gold).collect()
    assert all(c.content for c in chunks)
    with pytest.raises(Exception):
        stages.alerts_from_gold(spark, str(tmp_path / "missing")).collect()
