"""Incremental and streaming jobs end equal to the full rebuild."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from snapline import jobs
from snapline.plans import incremental
from snapline.streaming import daily_fact, flow_sums, pool_latest
from tests.compare import assert_same_rows

TABLES = ("pool_envelopes", "flow_envelopes", "subnet_envelopes")


def test_upsert_equals_rebuild(spark, sf, duck):
    assert_same_rows(jobs.upsert_daily_fact(spark, sf), duck.execute(incremental.UPSERTED_FACT_SQL).fetchall())


def test_stream_flow_sums_equal_batch(spark, sf, duck):
    assert_same_rows(jobs.stream_flow_daily_sums(spark, sf), duck.execute(flow_sums.STREAMED_FLOW_SUMS_SQL).fetchall())


def test_stream_pool_board_equals_batch(spark, sf, duck):
    assert_same_rows(jobs.stream_pool_latest_snapshot(spark, sf), duck.execute(pool_latest.POOL_BOARD_SQL).fetchall())


def test_stream_fact_equals_batch(spark, sf, duck):
    assert_same_rows(
        jobs.stream_subnet_daily_incremental(spark, sf),
        duck.execute(incremental.STREAMED_FACT_SQL).fetchall(),
    )


@pytest.fixture()
def folder_tables(spark, tmp_path, sf):
    """Envelope tables that are folders of several files, as Spark writes them."""
    for table in TABLES:
        spark.read.parquet(f"{sf}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def test_stream_flow_sums_of_folders_equal_batch(spark, folder_tables, duck):
    sums = jobs.stream_flow_daily_sums(spark, folder_tables)
    assert_same_rows(sums, duck.execute(flow_sums.STREAMED_FLOW_SUMS_SQL).fetchall())


def test_stream_pool_board_of_folders_equals_batch(spark, folder_tables, duck):
    board = jobs.stream_pool_latest_snapshot(spark, folder_tables)
    assert_same_rows(board, duck.execute(pool_latest.POOL_BOARD_SQL).fetchall())


def test_stream_fact_of_folders_equals_batch(spark, folder_tables, duck):
    fact = jobs.stream_subnet_daily_incremental(spark, folder_tables)
    assert_same_rows(fact, duck.execute(incremental.STREAMED_FACT_SQL).fetchall())


@pytest.fixture()
def landing_dir(tmp_path, sf):
    """Envelope tables re-landed as one folder per table with one file per landing month,
    so streams see several batches; the second half lands after a restart."""
    first, second = tmp_path / "first", tmp_path / "second"
    for table in TABLES:
        data = pq.read_table(os.path.join(sf, f"{table}.parquet"))
        months = sorted({dt[:7] for dt in data.column("dt").to_pylist()})
        for i, month in enumerate(months):
            mask = [dt.startswith(month) for dt in data.column("dt").to_pylist()]
            part = data.filter(mask)
            target = (first if i < len(months) // 2 else second) / f"{month}-{table}.parquet"
            target.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(part, target)
    return first, second


def _land(src, dst):
    for name in sorted(os.listdir(src)):
        table = next(t for t in TABLES if name.endswith(f"{t}.parquet"))
        folder = dst / table
        folder.mkdir(exist_ok=True)
        shutil.copy(src / name, folder / name)


def test_stream_restart_applies_each_batch_once(spark, duck, tmp_path, landing_dir):
    first, second = landing_dir
    live = tmp_path / "live"
    live.mkdir()
    _land(first, live)
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    sums, sums_ckpt = str(tmp_path / "sums"), str(tmp_path / "sums_ckpt")
    daily_fact.run(spark, str(live), store, ckpt, max_files_per_trigger=2, table_folders=True)
    flow_sums.run(spark, str(live), sums, sums_ckpt, max_files_per_trigger=2, table_folders=True)
    _land(second, live)
    result = daily_fact.run(spark, str(live), store, ckpt, max_files_per_trigger=2, table_folders=True)
    assert_same_rows(result.select(
        "netuid", "as_of_date", "alpha_price_tao", "net_flow_tao", "emission_share",
        "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio",
    ), duck.execute(incremental.STREAMED_FACT_SQL).fetchall())
    sums_df = flow_sums.run(spark, str(live), sums, sums_ckpt, max_files_per_trigger=2, table_folders=True)
    assert_same_rows(sums_df, duck.execute(flow_sums.STREAMED_FLOW_SUMS_SQL).fetchall())


def test_interrupted_batch_gets_lost_rows_back(spark, sf, duck, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    from snapline.sources.envelopes import DATASETS, explode_records, read_envelopes

    def landed(condition):
        return {name: explode_records(read_envelopes(spark, sf, name).where(condition)) for name in DATASETS}

    store = incremental.FactStore(spark, str(tmp_path / "store"), buckets=2)
    store.apply("first", landed(F.col("dt") <= "2025-12-24"))

    def stopped(*_, **__):
        for part in (tmp_path / "store" / "fact").glob("bucket=*"):
            part.rename(tmp_path / f"removed-{part.name}")  # as when a job stops between delete and move
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(incremental.FactStore, "_replace_entities", stopped)
        store.apply("second", landed(F.col("dt") > "2025-12-24"))
    again = incremental.FactStore(spark, str(tmp_path / "store"), buckets=64)
    assert again.buckets == 2
    assert again.apply("second", landed(F.col("dt") > "2025-12-24"))
    columns = jobs.UPSERT_COLUMNS
    assert_same_rows(again.read_fact().select(*columns), duck.execute(incremental.UPSERTED_FACT_SQL).fetchall())
