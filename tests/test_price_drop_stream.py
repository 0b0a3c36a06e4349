"""The live price-drop alert against a plain walk over all staged rows, in one batch and in several with a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapline import jobs
from snapline.sources.envelopes import read_envelopes
from snapline.streaming import price_drops
from tests.compare import assert_same_rows
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


def _walk(rows):
    """Alerts by the rule's words: every counted row is compared with all counted before it."""
    usable = [r for r in rows if r.alpha_price_tao and r.alpha_price_tao > 0 and r.snapshot_at <= r.fetched_at + 24 * HOUR]
    best = {}
    for r in usable:
        key = (r.netuid, r.fetched_at)
        best[key] = max(best.get(key, (r.snapshot_at, r.alpha_price_tao)), (r.snapshot_at, r.alpha_price_tao))
    alerts, counted, breach = [], {}, {}
    for (netuid, _), (at, price) in sorted(best.items()):
        seen = counted.setdefault(netuid, [])
        if seen and at <= max(seen)[0]:
            continue
        old = [s for s in seen if s[0] <= at - 168 * HOUR]
        change = price / max(old)[1] - 1 if old else None
        now = change is not None and change <= -0.15
        if now and not breach.get(netuid):
            alerts.append((netuid, at, price, max(old)[1], change))
        breach[netuid] = now
        seen.append((at, price))
    return alerts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_a_walk(spark, scale):
    root = data_dir(scale)
    expected = _walk(jobs.stage_pool_snapshots(spark, root).collect())
    assert expected
    assert_same_rows(jobs.stream_alert_onsets(spark, root), expected)


def test_batches_and_a_restart_change_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    landed = read_envelopes(spark, root, "pools")
    folder, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    for start, end in (("2025-07", "2025-09"), ("2025-09", "2025-10"), ("2025-10", "2026-01")):
        part = landed.where((F.col("dt") >= start) & (F.col("dt") < end)).coalesce(1)
        part.write.mode("append").parquet(f"{folder}/pool_envelopes")
        alerts = price_drops.run(spark, folder, out, checkpoint, table_folders=True)
    assert_same_rows(alerts, _walk(jobs.stage_pool_snapshots(spark, root).collect()))


def test_alerts_of_a_table_with_several_files(spark, tmp_path):
    root = data_dir("sf0.001")
    read_envelopes(spark, root, "pools").repartition(3).write.parquet(f"{tmp_path}/pool_envelopes.parquet")
    assert_same_rows(jobs.stream_alert_onsets(spark, str(tmp_path)), _walk(jobs.stage_pool_snapshots(spark, root).collect()))
